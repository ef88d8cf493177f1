-- Boxes kept when a scene's detections are taken by score and merged into the first kept one they overlap by half.
WITH RECURSIVE ranked AS (
    SELECT *, row_number() OVER (PARTITION BY scene_id ORDER BY isnan(score), CASE WHEN NOT isnan(score) THEN score END DESC, det_id) AS place,
           isfinite(x2 - x1) AND isfinite(y2 - y1) AND x2 > x1 AND y2 > y1 AS solid
    FROM detections
),
near AS (
    SELECT scene_id, a, b FROM (
        SELECT a.scene_id, a.place AS a, b.place AS b,
               greatest(least(a.x2, b.x2) - greatest(a.x1, b.x1), 0) * greatest(least(a.y2, b.y2) - greatest(a.y1, b.y1), 0) AS shared,
               (a.x2 - a.x1) * (a.y2 - a.y1) + (b.x2 - b.x1) * (b.y2 - b.y1) AS areas
        FROM ranked a JOIN ranked b ON a.scene_id = b.scene_id AND a.place < b.place AND a.solid AND b.solid
    ) WHERE round(shared / (areas - shared), 9) >= 0.5
),
before AS (
    SELECT r.scene_id, r.place, coalesce(list(n.a ORDER BY n.a) FILTER (n.a IS NOT NULL), []) AS earlier
    FROM ranked r LEFT JOIN near n ON n.scene_id = r.scene_id AND n.b = r.place GROUP BY ALL
),
step AS (
    SELECT scene_id, 1::BIGINT AS place, [1::BIGINT] AS kept, 1::BIGINT AS target FROM before WHERE place = 1
    UNION ALL
    SELECT b.scene_id, b.place,
           CASE WHEN len(list_intersect(b.earlier, s.kept)) = 0 THEN list_append(s.kept, b.place) ELSE s.kept END,
           coalesce(list_min(list_intersect(b.earlier, s.kept)), b.place)
    FROM step s JOIN before b ON b.scene_id = s.scene_id AND b.place = s.place + 1
),
counted AS (
    SELECT s.scene_id, s.target, count(*) AS n_boxes, count(DISTINCT r.detector) AS n_detectors
    FROM step s JOIN ranked r ON r.scene_id = s.scene_id AND r.place = s.place GROUP BY ALL
)
SELECT r.det_id, r.scene_id, r.x1, r.y1, r.x2, r.y2, r.score, c.n_boxes, c.n_detectors
FROM counted c JOIN ranked r ON r.scene_id = c.scene_id AND r.place = c.target
