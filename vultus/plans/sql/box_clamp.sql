-- Integer crop box of every detection clamped to its frame, with its status.
WITH scenes AS (
    SELECT scene_id, any_value(camera_id) AS camera_id, any_value(captured_at) AS captured_at,
           any_value(path) AS path, any_value(image) AS image
    FROM scene_frames GROUP BY scene_id
)
SELECT d.det_id, d.scene_id,
       CASE WHEN s.image IS NOT NULL THEN greatest(0, trunc(d.x1)::BIGINT) END::INTEGER AS x1,
       CASE WHEN s.image IS NOT NULL THEN greatest(0, trunc(d.y1)::BIGINT) END::INTEGER AS y1,
       CASE WHEN s.image IS NOT NULL THEN least(s.image.width, trunc(d.x2)::BIGINT) END::INTEGER AS x2,
       CASE WHEN s.image IS NOT NULL THEN least(s.image.height, trunc(d.y2)::BIGINT) END::INTEGER AS y2,
       CASE WHEN s.image IS NULL THEN 'no_scene'
            WHEN least(s.image.width, trunc(d.x2)::BIGINT) <= greatest(0, trunc(d.x1)::BIGINT)
              OR least(s.image.height, trunc(d.y2)::BIGINT) <= greatest(0, trunc(d.y1)::BIGINT) THEN 'empty_crop'
            ELSE 'ok' END AS status
FROM detections d LEFT JOIN scenes s ON s.scene_id = d.scene_id
