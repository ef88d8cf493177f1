-- Pairs of subjects that share a name, a photo or a face.
WITH enrolled AS (
    SELECT content_hash, min(vec_id) AS vec_id, arg_min(label, vec_id) AS label, arg_min(embedding, vec_id)::DOUBLE[] AS emb
    FROM face_vectors
    WHERE model_id = 'embedder_v2' AND label IS NOT NULL AND source <> 'failed' AND len(embedding) = 512
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    GROUP BY path, content_hash
),
parts AS (
    SELECT label, generate_subscripts(emb, 1) AS i, unnest(emb) / CASE WHEN nrm > 0 THEN nrm ELSE 1 END AS x
    FROM (SELECT *, sqrt(list_dot_product(emb, emb)) AS nrm FROM enrolled)
),
centre AS (
    SELECT label::BIGINT + 1 AS id, list(x ORDER BY i) AS c
    FROM (SELECT label, i, avg(x) AS x FROM parts GROUP BY label, i) GROUP BY label
),
names AS (
    SELECT subject_no AS id, trim(regexp_replace(lower(nfc_normalize(display_name)), '\s+', ' ', 'g')) AS name FROM subjects
),
found AS (
    SELECT a.id AS a, b.id AS b, 'name' AS kind FROM names a JOIN names b ON a.name = b.name AND a.id < b.id WHERE a.name <> ''
    UNION ALL
    SELECT a.label::BIGINT + 1, b.label::BIGINT + 1, 'photo' FROM enrolled a JOIN enrolled b ON a.content_hash = b.content_hash AND a.label < b.label
    UNION ALL
    SELECT a.id, b.id, 'face' FROM centre a JOIN centre b ON a.id < b.id
    WHERE round(list_dot_product(a.c, b.c) / nullif(sqrt(list_dot_product(a.c, a.c) * list_dot_product(b.c, b.c)), 0), 9) >= 0.6
)
SELECT a AS subject_a, b AS subject_b, bool_or(kind = 'name') AS same_name, bool_or(kind = 'photo') AS same_photo, bool_or(kind = 'face') AS same_face
FROM found GROUP BY a, b
