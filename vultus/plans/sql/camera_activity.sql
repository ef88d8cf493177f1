-- Scenes, scenes with faces, replays and median lag per camera and hour of arrival.
WITH scenes AS (
    SELECT scene_id, any_value(camera_id) AS camera_id, any_value(ingested_at) AS ingested_at,
           any_value(captured_at) AS captured_at, count(*) AS copies
    FROM scene_frames GROUP BY scene_id
),
faces AS (SELECT DISTINCT scene_id FROM detections WHERE isfinite(score) AND score >= 0.3)
SELECT camera_id, date_trunc('hour', ingested_at) AS hour, count(*) AS n_scenes,
       count(*) FILTER (WHERE scene_id IN (SELECT scene_id FROM faces)) AS n_with_faces,
       sum(copies - 1)::BIGINT AS n_replayed,
       median(epoch_us(ingested_at) - epoch_us(captured_at)) / 1e6 AS median_lag_seconds
FROM scenes GROUP BY ALL
