-- Every photo that both face models embedded, named by each after the most similar other photo.
WITH usable AS (
    SELECT model_id, path, content_hash, min(vec_id) AS vec_id, arg_min(label, vec_id) AS label, arg_min(embedding, vec_id)::DOUBLE[] AS emb
    FROM face_vectors
    WHERE path IS NOT NULL AND content_hash IS NOT NULL AND label IS NOT NULL AND source <> 'failed' AND len(embedding) = 512
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0 AND model_id IN ('embedder_v1', 'embedder_v2')
    GROUP BY ALL
),
photos AS (
    SELECT *, sqrt(list_dot_product(emb, emb)) AS nrm FROM usable
    SEMI JOIN (SELECT path, content_hash FROM usable GROUP BY ALL HAVING count(*) = 2) USING (path, content_hash)
),
best AS (
    SELECT a.model_id, a.path, a.content_hash, b.label
    FROM photos a JOIN photos b ON a.model_id = b.model_id AND a.content_hash <> b.content_hash
    QUALIFY row_number() OVER (
        PARTITION BY a.model_id, a.vec_id
        ORDER BY round(CASE WHEN a.nrm = 0 OR b.nrm = 0 THEN 0.0 ELSE list_dot_product(a.emb, b.emb) / (a.nrm * b.nrm) END, 9) DESC, b.vec_id
    ) = 1
)
SELECT p.path, p.content_hash, p.label, o.label AS old_pred_label, n.label AS new_pred_label, o.label IS DISTINCT FROM n.label AS changed
FROM photos p
LEFT JOIN best o ON o.model_id = 'embedder_v1' AND o.path = p.path AND o.content_hash = p.content_hash
LEFT JOIN best n ON n.model_id = 'embedder_v2' AND n.path = p.path AND n.content_hash = p.content_hash
WHERE p.model_id = 'embedder_v2'
