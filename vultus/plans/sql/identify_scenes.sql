-- Identity of every numbered face box of every scene with an image.
WITH scenes AS (
    SELECT scene_id, any_value(camera_id) AS camera_id, any_value(captured_at) AS captured_at,
           any_value(path) AS path, any_value(image) AS image
    FROM scene_frames GROUP BY scene_id
),
gallery AS (
    SELECT min(vec_id) AS vec_id, arg_min(label, vec_id) AS label, arg_min(embedding, vec_id)::DOUBLE[] AS emb
    FROM face_vectors
    WHERE model_id = 'embedder_v2' AND label IS NOT NULL AND source <> 'failed' AND embedding IS NOT NULL AND len(embedding) = 512 AND len(list_filter(embedding, lambda x: isnan(x))) = 0
    GROUP BY path, content_hash
),
boxes AS (
    SELECT d.det_id, d.scene_id, d.x1, d.y1, d.x2, d.y2,
           row_number() OVER (PARTITION BY d.scene_id ORDER BY d.x1, d.det_id) AS face_no
    FROM detections d JOIN scenes s ON s.scene_id = d.scene_id
    WHERE d.detector = 'boxnet_s' AND s.image IS NOT NULL
),
clamped AS (
    SELECT b.*, greatest(0, trunc(b.x1)::BIGINT) AS cx1, greatest(0, trunc(b.y1)::BIGINT) AS cy1,
           least(s.image.width, trunc(b.x2)::BIGINT) AS cx2, least(s.image.height, trunc(b.y2)::BIGINT) AS cy2
    FROM boxes b JOIN scenes s ON s.scene_id = b.scene_id
),
crop AS (
    SELECT det_id, arg_min(embedding, vec_id) AS embedding FROM face_vectors
    WHERE det_id IS NOT NULL AND model_id = 'embedder_v2' GROUP BY det_id
),
crop_ok AS (SELECT det_id, embedding::DOUBLE[] AS emb FROM crop WHERE embedding IS NOT NULL AND len(embedding) = 512 AND len(list_filter(embedding, lambda x: isnan(x))) = 0),
pairs AS (
    SELECT c.det_id, g.vec_id, g.label,
           CASE WHEN c.nrm = 0 OR g.nrm = 0 THEN 0.0 ELSE list_dot_product(c.emb, g.emb) / (c.nrm * g.nrm) END AS sim
    FROM (SELECT *, sqrt(list_dot_product(emb, emb)) AS nrm FROM crop_ok) c
    CROSS JOIN (SELECT *, sqrt(list_dot_product(emb, emb)) AS nrm FROM gallery) g
),
best AS (
    SELECT det_id, label, sim FROM (
        SELECT *, row_number() OVER (PARTITION BY det_id ORDER BY round(sim, 9) DESC, vec_id) AS r FROM pairs
    ) WHERE r = 1
),
named AS (
    SELECT det_id, sim AS confidence, CASE WHEN sim < 0.3 THEN 'Unknown' ELSE 's' || (label + 1) END AS identity
    FROM best
),
identified AS (
    SELECT c.scene_id, c.face_no, 'Face_' || c.face_no AS face_label, c.det_id,
           c.cx1 AS x1, c.cy1 AS y1, c.cx2 AS x2, c.cy2 AS y2,
           CASE WHEN c.cx2 <= c.cx1 OR c.cy2 <= c.cy1 THEN 'empty_crop'
                WHEN n.det_id IS NULL THEN 'no_vector' ELSE 'ok' END AS status,
           n.identity, n.confidence
    FROM clamped c LEFT JOIN named n ON n.det_id = c.det_id
)
SELECT scene_id, face_no::INTEGER AS face_no, face_label, det_id, x1::INTEGER AS x1, y1::INTEGER AS y1,
       x2::INTEGER AS x2, y2::INTEGER AS y2,
       CASE WHEN status = 'ok' THEN identity END AS identity, CASE WHEN status = 'ok' THEN confidence END AS confidence,
       status
FROM identified
