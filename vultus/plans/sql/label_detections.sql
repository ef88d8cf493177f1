-- Identity of every numbered detection box, kept without one.
WITH gallery AS (
    SELECT min(vec_id) AS vec_id, arg_min(label, vec_id) AS label, arg_min(embedding, vec_id)::DOUBLE[] AS emb
    FROM face_vectors
    WHERE model_id = 'embedder_v2' AND label IS NOT NULL AND source <> 'failed' AND embedding IS NOT NULL AND len(embedding) = 512 AND len(list_filter(embedding, lambda x: isnan(x))) = 0
    GROUP BY path, content_hash
),
boxes AS (
    SELECT det_id, scene_id, row_number() OVER (PARTITION BY scene_id ORDER BY x1, det_id) AS face_no
    FROM detections WHERE detector = 'boxnet_s'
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
)
SELECT b.scene_id, b.face_no::INTEGER AS face_no, b.det_id,
       CASE WHEN x.det_id IS NULL THEN NULL WHEN x.sim < 0.3 THEN 'Unknown' ELSE 's' || (x.label + 1) END AS identity,
       x.sim AS confidence, CASE WHEN x.det_id IS NULL THEN 'no_identity' ELSE 'ok' END AS status
FROM boxes b LEFT JOIN best x ON x.det_id = b.det_id
