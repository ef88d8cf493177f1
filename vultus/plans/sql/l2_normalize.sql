-- Every stored vector without nulls or NaN scaled to unit length, zero vectors left at zero.
WITH v AS (
    SELECT vec_id, embedding::DOUBLE[] AS emb FROM face_vectors
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: isnan(x))) = 0
),
n AS (SELECT *, sqrt(list_dot_product(emb, emb)) AS norm FROM v),
s AS (SELECT *, list_transform(emb, lambda x: (x / (norm + 1e-8))::FLOAT) AS embedding FROM n)
SELECT vec_id, len(emb)::INTEGER AS dim, norm,
       sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS norm_after, embedding
FROM s
