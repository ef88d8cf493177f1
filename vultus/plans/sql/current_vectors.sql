-- The stored vector of every labelled image that matches its present content.
WITH images AS (
    SELECT path, md5(content) AS content_hash, regexp_extract(path, '/s([0-9]+)/([0-9]+)\.pgm$', 1) AS n,
           regexp_extract(path, '/s([0-9]+)/([0-9]+)\.pgm$', 2) AS j
    FROM face_files WHERE length > 0
)
SELECT i.path, (i.n::BIGINT - 1)::INTEGER AS label, v.vec_id, v.source, v.det_score, v.embedding
FROM images i JOIN face_vectors v ON v.path = i.path AND v.content_hash = i.content_hash AND v.model_id = 'embedder_v2'
WHERE try_cast(i.n AS BIGINT) > 0 AND try_cast(i.j AS BIGINT) > 0
QUALIFY row_number() OVER (PARTITION BY i.path ORDER BY v.vec_id) = 1
