-- Which current face images reuse a stored vector and which need embedding.
WITH cur AS (
    SELECT path, md5(content) AS content_hash FROM face_files
    WHERE length > 0
      AND TRY_CAST(regexp_extract(path, '/s([0-9]+)/([0-9]+)\.pgm$', 1) AS BIGINT) > 0
      AND TRY_CAST(regexp_extract(path, '/s([0-9]+)/([0-9]+)\.pgm$', 2) AS BIGINT) > 0
),
stored AS (
    SELECT path, content_hash, min(vec_id) AS vec_id FROM face_vectors
    WHERE model_id = 'embedder_v2' AND path IS NOT NULL GROUP BY path, content_hash
)
SELECT c.path, c.content_hash, CASE WHEN s.vec_id IS NULL THEN 'embed' ELSE 'reuse' END AS status, s.vec_id
FROM cur c LEFT JOIN stored s ON s.path = c.path AND s.content_hash = c.content_hash
