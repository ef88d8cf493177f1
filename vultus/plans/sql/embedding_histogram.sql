-- 120-bin histogram of all components of the current model's stored vectors.
WITH v AS (
    SELECT vec_id, path, content_hash, embedding FROM face_vectors
    WHERE model_id = 'embedder_v2' AND embedding IS NOT NULL AND len(embedding) = 512 AND len(list_filter(embedding, lambda x: isnan(x))) = 0
),
kept AS (
    SELECT embedding FROM v WHERE path IS NULL
    UNION ALL
    SELECT arg_min(embedding, vec_id) FROM v WHERE path IS NOT NULL GROUP BY path, content_hash
),
vals AS (SELECT unnest(embedding)::DOUBLE AS x FROM kept),
ext AS (SELECT min(x) AS lo, max(x) AS hi FROM vals),
edges AS (
    SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
           CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM ext
),
binned AS (
    SELECT least(greatest(floor((x - lo) / ((hi - lo) / 120)), 0), 119)::INTEGER AS b, x, lo, hi
    FROM vals, edges
),
fixed AS (
    SELECT CASE WHEN x < lo + b * ((hi - lo) / 120) AND b > 0 THEN b - 1
                WHEN x >= lo + (b + 1) * ((hi - lo) / 120) AND b < 119 THEN b + 1 ELSE b END AS b
    FROM binned
),
counts AS (SELECT b, count(*) AS c FROM fixed GROUP BY b)
SELECT r.range::INTEGER AS bin, lo + r.range * ((hi - lo) / 120) AS lower, lo + (r.range + 1) * ((hi - lo) / 120) AS upper,
       coalesce(c, 0) AS count
FROM range(120) r CROSS JOIN edges LEFT JOIN counts ON counts.b = r.range
