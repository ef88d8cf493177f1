-- Performance report of an enrolment run: the four matchers on the seeded split.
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
ks AS (SELECT unnest([1, 3, 5]) AS k),
votes AS (
    SELECT probe_id, k, gallery_label, count(*) AS c
    FROM nb_ranked JOIN ks ON rnk <= k GROUP BY probe_id, k, gallery_label
),
best AS (
    SELECT probe_id, k, gallery_label AS pred_label,
           row_number() OVER (PARTITION BY probe_id, k ORDER BY c DESC, gallery_label) AS o
    FROM votes
),
knn AS (
    SELECT 'knn_k' || t.k AS model, t.vec_id AS probe_id, t.label, b.pred_label
    FROM (SELECT * FROM test CROSS JOIN ks) t
    JOIN best b ON b.probe_id = t.vec_id AND b.k = t.k AND b.o = 1
),
matcher AS (
    SELECT 'cosine_matcher' AS model, t.vec_id AS probe_id, t.label,
           CASE WHEN 1 - r.similarity <= 0.4 THEN r.gallery_label ELSE -1 END AS pred_label
    FROM test t JOIN nb_ranked r ON r.probe_id = t.vec_id AND r.rnk = 1
),
preds AS (SELECT * FROM knn UNION ALL SELECT * FROM matcher),
acc AS (
    SELECT model, count(*) AS n,
           avg(CASE WHEN pred_label = label THEN 1.0 ELSE 0.0 END) AS accuracy,
           avg(CASE WHEN pred_label <> -1 THEN 1.0 ELSE 0.0 END) AS coverage
    FROM preds GROUP BY model
),
ok AS (SELECT * FROM preds WHERE pred_label <> -1),
classes AS (SELECT DISTINCT model, label AS c FROM ok UNION SELECT DISTINCT model, pred_label AS c FROM ok),
per AS (
    SELECT cl.model, cl.c,
           count(*) FILTER (WHERE ok.label = cl.c AND ok.pred_label = cl.c) AS tp,
           count(*) FILTER (WHERE ok.pred_label = cl.c) AS n_pred,
           count(*) FILTER (WHERE ok.label = cl.c) AS n_true
    FROM classes cl JOIN ok ON ok.model = cl.model GROUP BY cl.model, cl.c
),
pr AS (
    SELECT *, CASE WHEN n_pred > 0 THEN tp / n_pred ELSE 0.0 END AS p,
              CASE WHEN n_true > 0 THEN tp / n_true ELSE 0.0 END AS r
    FROM per
),
macro AS (
    SELECT model, avg(p) AS precision_macro, avg(r) AS recall_macro,
           avg(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END) AS f1_macro
    FROM pr GROUP BY model
),
evaluated AS (
    SELECT acc.*, coalesce(macro.precision_macro, 0.0) AS precision_macro,
           coalesce(macro.recall_macro, 0.0) AS recall_macro, coalesce(macro.f1_macro, 0.0) AS f1_macro
    FROM acc LEFT JOIN macro USING (model)
)
SELECT model, n AS n_test, round(accuracy, 4) AS accuracy,
       round(precision_macro, 4) AS precision_macro, round(recall_macro, 4) AS recall_macro,
       round(f1_macro, 4) AS f1_macro
FROM evaluated
