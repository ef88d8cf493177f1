-- Shares of held-out faces named rightly, wrongly or not at all, and of strangers accepted, per threshold.
WITH enrolled AS (
    SELECT min(vec_id) AS vec_id, arg_min(label, vec_id) AS label, arg_min(embedding, vec_id)::DOUBLE[] AS emb
    FROM face_vectors
    WHERE model_id = 'embedder_v2' AND label IS NOT NULL AND source <> 'failed' AND len(embedding) = 512
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    GROUP BY path, content_hash
),
numbered AS (
    SELECT *, sqrt(list_dot_product(emb, emb)) AS nrm, count(*) OVER (PARTITION BY label) AS n,
           row_number() OVER (PARTITION BY label ORDER BY md5('42:' || vec_id), vec_id) AS rn
    FROM enrolled
),
split AS (SELECT *, rn <= least(floor(0.3 * n + 0.5), n - 1) AS is_test FROM numbered),
pairs AS (
    SELECT p.vec_id AS probe, g.vec_id, g.label = p.label AS own,
           round(CASE WHEN p.nrm = 0 OR g.nrm = 0 THEN 0.0 ELSE list_dot_product(p.emb, g.emb) / (p.nrm * g.nrm) END, 9) AS sim
    FROM split p CROSS JOIN split g WHERE p.is_test AND NOT g.is_test
),
best AS (
    SELECT probe, arg_max(own, (sim, -vec_id)) AS own, max(sim) AS sim, max(sim) FILTER (WHERE NOT own) AS other
    FROM pairs GROUP BY probe
)
SELECT pct::INTEGER AS threshold_pct, avg((own AND sim >= pct / 100)::INTEGER) AS correct,
       avg((NOT own AND sim >= pct / 100)::INTEGER) AS wrong, avg((sim < pct / 100)::INTEGER) AS rejected,
       avg(coalesce(other >= pct / 100, false)::INTEGER) AS stranger_accepted
FROM range(101) t(pct) LEFT JOIN best ON true GROUP BY pct
