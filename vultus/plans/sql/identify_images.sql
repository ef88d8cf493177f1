-- Nearest training vector of each stored face image, confidence over all enrolled vectors.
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
current AS (
    SELECT e.vec_id, e.path, e.label, e.emb
    FROM face_files f
    JOIN valid v ON v.path = f.path AND v.content_hash = md5(f.content)
    JOIN enrolled e ON e.vec_id = v.vec_id
    WHERE f.path LIKE '%.pgm'
),
probes AS (SELECT arg_min(vec_id, vec_id) AS vec_id, path, arg_min(label, vec_id) AS label,
                  arg_min(emb, vec_id) AS emb FROM current GROUP BY path),
nb AS (
    SELECT p.vec_id AS probe_id, g.vec_id AS gallery_id, g.label AS gallery_label,
           CASE WHEN p.nrm = 0 OR g.nrm = 0 THEN 0.0
                ELSE list_dot_product(p.emb, g.emb) / (p.nrm * g.nrm) END AS similarity
    FROM (SELECT *, sqrt(list_dot_product(emb, emb)) AS nrm FROM probes) p
    CROSS JOIN (SELECT *, sqrt(list_dot_product(emb, emb)) AS nrm FROM train) g
),
nb_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY round(similarity, 9) DESC, gallery_id) AS rnk
    FROM nb
),
cf AS (
    SELECT p.vec_id AS probe_id, g.vec_id AS gallery_id, g.label AS gallery_label,
           CASE WHEN p.nrm = 0 OR g.nrm = 0 THEN 0.0
                ELSE list_dot_product(p.emb, g.emb) / (p.nrm * g.nrm) END AS similarity
    FROM (SELECT *, sqrt(list_dot_product(emb, emb)) AS nrm FROM probes) p
    CROSS JOIN (SELECT *, sqrt(list_dot_product(emb, emb)) AS nrm FROM enrolled) g
),
cf_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY round(similarity, 9) DESC, gallery_id) AS rnk
    FROM cf
)
SELECT p.path, p.vec_id, p.label::INTEGER AS label, r.gallery_label::INTEGER AS pred_label,
       's' || (r.gallery_label + 1) AS predicted, c.similarity AS confidence, r.gallery_label = p.label AS correct
FROM probes p
JOIN nb_ranked r ON r.probe_id = p.vec_id AND r.rnk = 1
JOIN cf_ranked c ON c.probe_id = p.vec_id AND c.rnk = 1
