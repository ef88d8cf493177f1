-- Per label, the least similarity in hundredths that at most one stranger in a thousand reaches.
WITH enrolled AS (
    SELECT min(vec_id) AS vec_id, arg_min(label, vec_id) AS label, arg_min(embedding, vec_id)::DOUBLE[] AS emb
    FROM face_vectors
    WHERE model_id = 'embedder_v2' AND label IS NOT NULL AND source <> 'failed' AND len(embedding) = 512
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    GROUP BY path, content_hash
),
scores AS (
    SELECT b.label, a.label = b.label AS own, a.vec_id,
           max(round(CASE WHEN a.nrm = 0 OR b.nrm = 0 THEN 0.0 ELSE list_dot_product(a.emb, b.emb) / (a.nrm * b.nrm) END, 9)) AS score
    FROM (SELECT *, sqrt(list_dot_product(emb, emb)) AS nrm FROM enrolled) a
    JOIN (SELECT *, sqrt(list_dot_product(emb, emb)) AS nrm FROM enrolled) b ON a.vec_id <> b.vec_id
    GROUP BY b.label, a.label = b.label, a.vec_id
),
sizes AS (SELECT label, count(*) AS n_vectors, (SELECT count(*) FROM enrolled) - count(*) AS n_strangers FROM enrolled GROUP BY label),
shares AS (
    SELECT z.label, z.n_vectors, z.n_strangers, p.pct,
           count(*) FILTER (NOT own AND score >= p.pct / 100.0::DOUBLE) / greatest(z.n_strangers, 1) AS strangers,
           count(*) FILTER (own AND score >= p.pct / 100.0::DOUBLE) / z.n_vectors AS own
    FROM sizes z CROSS JOIN (SELECT unnest(range(101)) AS pct) p LEFT JOIN scores s ON s.label = z.label GROUP BY z.label, z.n_vectors, z.n_strangers, p.pct
),
least AS (SELECT label, min(pct) AS pct FROM shares WHERE strangers <= 0.001 GROUP BY label)
SELECT z.label, z.n_vectors, l.pct::INTEGER AS threshold_pct, s.strangers AS stranger_accepted, CASE WHEN z.n_vectors > 1 THEN s.own END AS own_accepted
FROM sizes z LEFT JOIN least l ON l.label = z.label LEFT JOIN shares s ON s.label = z.label AND s.pct = l.pct
