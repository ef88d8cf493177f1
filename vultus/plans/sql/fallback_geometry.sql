-- Best detection's box and landmarks per scene, or an estimated box and five points.
WITH scenes AS (
    SELECT scene_id, any_value(camera_id) AS camera_id, any_value(captured_at) AS captured_at,
           any_value(path) AS path, any_value(image) AS image
    FROM scene_frames GROUP BY scene_id
),
best AS (
    SELECT scene_id, arg_min(det_id, (-score, det_id)) AS det_id FROM detections
    WHERE score >= 0.3 AND isfinite(score) GROUP BY scene_id
),
chosen AS (SELECT d.* FROM detections d JOIN best USING (det_id))
SELECT s.scene_id, c.det_id IS NULL AS estimated,
       coalesce(trunc(c.x1)::INTEGER, 3) AS x1, coalesce(trunc(c.y1)::INTEGER, 3) AS y1,
       CASE WHEN c.det_id IS NULL THEN s.image.width - 3 ELSE trunc(c.x2)::INTEGER END AS x2,
       CASE WHEN c.det_id IS NULL THEN s.image.height - 3 ELSE trunc(c.y2)::INTEGER END AS y2,
       CASE WHEN c.det_id IS NULL THEN [
               {'x': s.image.width // 3, 'y': s.image.height // 3},
               {'x': 2 * s.image.width // 3, 'y': s.image.height // 3},
               {'x': s.image.width // 2, 'y': s.image.height // 2},
               {'x': s.image.width // 3, 'y': 2 * s.image.height // 3},
               {'x': 2 * s.image.width // 3, 'y': 2 * s.image.height // 3}]
            ELSE list_transform(c.landmarks, lambda p: {'x': trunc(p.x)::INTEGER, 'y': trunc(p.y)::INTEGER}) END AS landmarks
FROM scenes s LEFT JOIN chosen c ON c.scene_id = s.scene_id
WHERE s.image IS NOT NULL
