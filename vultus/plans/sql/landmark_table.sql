-- Five named integer landmark points and the integer box of every detection with landmarks.
WITH pts AS (
    SELECT det_id, scene_id, x1, y1, x2, y2, unnest(landmarks) AS p, generate_subscripts(landmarks, 1) AS point_no
    FROM detections WHERE landmarks IS NOT NULL
)
SELECT det_id, point_no::INTEGER AS point_no,
       ['L-Eye', 'R-Eye', 'Nose', 'L-Mouth', 'R-Mouth'][point_no] AS point_name,
       trunc(p.x)::INTEGER AS x, trunc(p.y)::INTEGER AS y, scene_id,
       trunc(x1)::INTEGER AS bx1, trunc(y1)::INTEGER AS by1, trunc(x2)::INTEGER AS bx2, trunc(y2)::INTEGER AS by2
FROM pts
