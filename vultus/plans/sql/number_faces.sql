-- Left-to-right face numbers of each scene's boxes from one detector.
SELECT det_id, scene_id, row_number() OVER (PARTITION BY scene_id ORDER BY x1, det_id)::INTEGER AS face_no,
       'Face_' || row_number() OVER (PARTITION BY scene_id ORDER BY x1, det_id) AS face_label
FROM detections WHERE detector = 'boxnet_s'
