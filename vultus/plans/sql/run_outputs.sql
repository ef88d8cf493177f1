-- Items each stage of a scene run files under its run id, run time the latest arrival.
WITH scenes AS (
    SELECT scene_id, any_value(camera_id) AS camera_id, any_value(captured_at) AS captured_at,
           any_value(path) AS path, any_value(image) AS image
    FROM scene_frames GROUP BY scene_id
),
run AS (SELECT max(ingested_at) AS t FROM scene_frames),
boxes AS (
    SELECT d.scene_id,
           least(s.image.width, trunc(d.x2)::BIGINT) > greatest(0, trunc(d.x1)::BIGINT)
           AND least(s.image.height, trunc(d.y2)::BIGINT) > greatest(0, trunc(d.y1)::BIGINT) AS nonempty
    FROM detections d JOIN scenes s ON s.scene_id = d.scene_id
    WHERE d.detector = 'boxnet_s' AND s.image IS NOT NULL
),
counts AS (SELECT scene_id, count(*) AS n, count(*) FILTER (WHERE nonempty) AS n_ok FROM boxes GROUP BY scene_id),
runs AS (
    SELECT s.scene_id,
           'run_' || regexp_replace(regexp_extract(s.path, '([^/]*)$', 1), '\.[^.]*$', '') || '_'
           || strftime(run.t AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') AS run_id
    FROM scenes s, run WHERE s.image IS NOT NULL
),
stages AS (SELECT unnest(['detected', 'cropped', 'identified', 'labelled']) AS stage)
SELECT r.run_id, r.scene_id, st.stage,
       CASE WHEN st.stage IN ('detected', 'labelled') THEN coalesce(c.n, 0) ELSE coalesce(c.n_ok, 0) END AS n_items
FROM runs r CROSS JOIN stages st LEFT JOIN counts c ON c.scene_id = r.scene_id
