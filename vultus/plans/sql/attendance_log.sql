-- When, in how many scenes and on how many cameras each subject was seen per day.
WITH gallery AS (
    SELECT min(vec_id) AS vec_id, arg_min(label, vec_id) AS label, arg_min(embedding, vec_id)::DOUBLE[] AS emb
    FROM face_vectors
    WHERE model_id = 'embedder_v2' AND label IS NOT NULL AND source <> 'failed' AND len(embedding) = 512
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    GROUP BY path, content_hash
),
scenes AS (
    SELECT scene_id, any_value(camera_id) AS camera_id, any_value(captured_at) AS captured_at, any_value(path) AS path,
           any_value(image.width) AS width, any_value(image.height) AS height
    FROM scene_frames WHERE image IS NOT NULL GROUP BY scene_id
),
boxes AS (
    SELECT s.scene_id, d.det_id,
           least(width, trunc(x2)) > greatest(0, trunc(x1)) AND least(height, trunc(y2)) > greatest(0, trunc(y1)) AS cropped
    FROM detections d JOIN scenes s USING (scene_id) WHERE detector = 'boxnet_s'
),
crop AS (
    SELECT det_id, arg_min(coalesce(embedding, []), vec_id)::DOUBLE[] AS emb FROM face_vectors
    WHERE det_id IS NOT NULL AND model_id = 'embedder_v2' GROUP BY det_id
),
probes AS (
    SELECT det_id, emb, sqrt(list_dot_product(emb, emb)) AS nrm FROM crop SEMI JOIN (FROM boxes WHERE cropped) USING (det_id)
    WHERE len(emb) = 512 AND len(list_filter(emb, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
pairs AS (
    SELECT p.det_id, g.vec_id, g.label,
           CASE WHEN p.nrm = 0 OR g.nrm = 0 THEN 0.0 ELSE list_dot_product(p.emb, g.emb) / (p.nrm * g.nrm) END AS sim
    FROM probes p CROSS JOIN (SELECT *, sqrt(list_dot_product(emb, emb)) AS nrm FROM gallery) g
),
best AS (FROM pairs QUALIFY row_number() OVER (PARTITION BY det_id ORDER BY round(sim, 9) DESC, vec_id) = 1)
SELECT label::BIGINT + 1 AS subject_no, captured_at::DATE AS day, min(captured_at) AS first_seen, max(captured_at) AS last_seen,
       count(DISTINCT scene_id) AS n_scenes, count(DISTINCT camera_id) AS n_cameras
FROM best JOIN boxes USING (det_id) JOIN scenes USING (scene_id)
WHERE round(sim, 9) >= 0.3 AND captured_at IS NOT NULL
GROUP BY ALL
