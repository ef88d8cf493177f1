-- Review table of the first 16 held-out vectors: true name, 1-NN name and confidence.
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
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || vec_id::VARCHAR), vec_id) AS rn,
           count(*) OVER (PARTITION BY label) AS n
    FROM enrolled
),
test AS (SELECT * FROM numbered WHERE rn <= least((3 * n + 5) // 10, n - 1)),
train AS (SELECT * FROM numbered WHERE rn > least((3 * n + 5) // 10, n - 1)),
nb AS (
    SELECT p.vec_id AS probe_id, g.vec_id AS gallery_id, g.label AS gallery_label,
           CASE WHEN p.nrm = 0 OR g.nrm = 0 THEN 0.0
                ELSE list_dot_product(p.emb, g.emb) / (p.nrm * g.nrm) END AS similarity
    FROM (SELECT *, sqrt(list_dot_product(emb, emb)) AS nrm FROM test) p
    CROSS JOIN (SELECT *, sqrt(list_dot_product(emb, emb)) AS nrm FROM train) g
),
nb_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY round(similarity, 9) DESC, gallery_id) AS rnk
    FROM nb
),
files AS (SELECT path, min(length) AS length FROM face_files GROUP BY path)
SELECT t.vec_id, t.path, f.length AS file_length, 's' || (t.label + 1) AS true_name,
       's' || (r.gallery_label + 1) AS pred_name, r.similarity AS confidence, r.gallery_label = t.label AS correct
FROM test t JOIN nb_ranked r ON r.probe_id = t.vec_id AND r.rnk = 1
LEFT JOIN files f ON f.path = t.path
ORDER BY t.vec_id LIMIT 16
