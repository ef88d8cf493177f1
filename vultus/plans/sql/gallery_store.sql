-- The saved matching gallery: enrolled vectors scaled to unit length.
WITH valid AS (
    SELECT * FROM face_vectors
    WHERE model_id = 'embedder_v2' AND label IS NOT NULL AND source <> 'failed'
      AND embedding IS NOT NULL AND len(embedding) = 512 AND len(list_filter(embedding, lambda x: isnan(x))) = 0
),
enrolled AS (
    SELECT min(vec_id) AS vec_id, arg_min(path, vec_id) AS path, arg_min(label, vec_id) AS label,
           arg_min(embedding, vec_id)::DOUBLE[] AS emb
    FROM valid GROUP BY path, content_hash
)
SELECT vec_id, label::INTEGER AS label,
       list_transform(emb, lambda x: (x / (sqrt(list_dot_product(emb, emb)) + 1e-8))::FLOAT) AS embedding
FROM enrolled
