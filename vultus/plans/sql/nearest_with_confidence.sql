-- Nearest gallery label and raw cosine similarity of every scene-crop vector.
WITH valid AS (
    SELECT * FROM face_vectors
    WHERE model_id = 'embedder_v2' AND label IS NOT NULL AND source <> 'failed'
      AND embedding IS NOT NULL AND len(embedding) = 512 AND len(list_filter(embedding, lambda x: isnan(x))) = 0
),
enrolled AS (
    SELECT min(vec_id) AS vec_id, arg_min(path, vec_id) AS path, arg_min(label, vec_id) AS label,
           arg_min(embedding, vec_id)::DOUBLE[] AS emb
    FROM valid GROUP BY path, content_hash
),
probes AS (
    SELECT vec_id, det_id, (embedding IS NOT NULL AND len(embedding) = 512 AND len(list_filter(embedding, lambda x: isnan(x))) = 0) AS ok, embedding::DOUBLE[] AS emb FROM face_vectors
    WHERE det_id IS NOT NULL AND model_id = 'embedder_v2'
),
nb AS (
    SELECT p.vec_id AS probe_id, g.vec_id AS gallery_id, g.label AS gallery_label,
           CASE WHEN p.nrm = 0 OR g.nrm = 0 THEN 0.0
                ELSE list_dot_product(p.emb, g.emb) / (p.nrm * g.nrm) END AS similarity
    FROM (SELECT *, sqrt(list_dot_product(emb, emb)) AS nrm FROM (SELECT * FROM probes WHERE ok)) p
    CROSS JOIN (SELECT *, sqrt(list_dot_product(emb, emb)) AS nrm FROM enrolled) g
),
nb_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY round(similarity, 9) DESC, gallery_id) AS rnk
    FROM nb
)
SELECT p.vec_id AS probe_id, r.gallery_label::INTEGER AS pred_label, r.similarity AS confidence
FROM probes p LEFT JOIN nb_ranked r ON r.probe_id = p.vec_id AND r.rnk = 1
