-- Exact top-5 cosine neighbours of every valid scene-crop vector among the enrolled gallery.
WITH valid AS (
    SELECT * FROM face_vectors
    WHERE model_id = 'embedder_v2' AND label IS NOT NULL AND source <> 'failed'
      AND embedding IS NOT NULL AND len(embedding) = 512
      AND len(list_filter(embedding, lambda x: isnan(x))) = 0
),
gallery AS (
    SELECT min(vec_id) AS vec_id, arg_min(label, vec_id) AS label,
           arg_min(embedding, vec_id)::DOUBLE[] AS emb
    FROM valid GROUP BY path, content_hash
),
probes AS (
    SELECT vec_id, embedding::DOUBLE[] AS emb FROM face_vectors
    WHERE det_id IS NOT NULL AND model_id = 'embedder_v2'
      AND embedding IS NOT NULL AND len(embedding) = 512
      AND len(list_filter(embedding, lambda x: isnan(x))) = 0
),
pairs AS (
    SELECT p.vec_id AS probe_id, g.vec_id AS gallery_id, g.label AS gallery_label,
           CASE WHEN p.n = 0 OR g.n = 0 THEN 0.0
                ELSE list_dot_product(p.emb, g.emb) / (p.n * g.n) END AS similarity
    FROM (SELECT *, sqrt(list_dot_product(emb, emb)) AS n FROM probes) p
    CROSS JOIN (SELECT *, sqrt(list_dot_product(emb, emb)) AS n FROM gallery) g
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY round(similarity, 9) DESC, gallery_id) AS rnk
    FROM pairs
)
SELECT probe_id, rnk::INTEGER AS rank, gallery_id, gallery_label::INTEGER AS gallery_label, similarity
FROM ranked WHERE rnk <= 5
