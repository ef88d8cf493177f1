-- Agreement of each label's enrolled vectors with their centroid.
WITH enrolled AS (
    SELECT min(vec_id) AS vec_id, arg_min(label, vec_id) AS label, arg_min(embedding, vec_id)::DOUBLE[] AS emb
    FROM face_vectors
    WHERE model_id = 'embedder_v2' AND label IS NOT NULL AND source <> 'failed' AND len(embedding) = 512
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    GROUP BY path, content_hash
),
unit AS (
    SELECT vec_id, label, list_transform(emb, lambda x: CASE WHEN nrm > 0 THEN x / nrm ELSE 0 END) AS u
    FROM (SELECT *, sqrt(list_dot_product(emb, emb)) AS nrm FROM enrolled)
),
parts AS (SELECT label, unnest(u) AS x, generate_subscripts(u, 1) AS i FROM unit),
centre AS (
    SELECT label, list(x ORDER BY i) AS c FROM (SELECT label, i, avg(x) AS x FROM parts GROUP BY label, i) GROUP BY label
),
scored AS (
    SELECT u.label, CASE WHEN list_dot_product(c, c) > 0 THEN list_dot_product(u, c) / sqrt(list_dot_product(c, c)) ELSE 0 END AS s
    FROM unit u JOIN centre USING (label)
)
SELECT label, count(*) AS n_vectors, avg(s) AS mean_similarity, avg((s < 0.3)::INTEGER) AS share_below
FROM scored GROUP BY label
