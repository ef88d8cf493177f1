-- Seeded per-class 30% hold-out of the enrolled vectors, at least one train row per class.
WITH valid AS (
    SELECT * FROM face_vectors
    WHERE model_id = 'embedder_v2' AND label IS NOT NULL AND source <> 'failed'
      AND embedding IS NOT NULL AND len(embedding) = 512
      AND len(list_filter(embedding, lambda x: isnan(x))) = 0
),
enrolled AS (
    SELECT min(vec_id) AS vec_id, arg_min(label, vec_id) AS label FROM valid GROUP BY path, content_hash
),
numbered AS (
    SELECT vec_id, label,
           row_number() OVER (PARTITION BY label ORDER BY md5('42:' || vec_id::VARCHAR), vec_id) AS rn,
           count(*) OVER (PARTITION BY label) AS n
    FROM enrolled
)
SELECT vec_id, label::INTEGER AS label, rn::INTEGER AS rn, rn <= least((3 * n + 5) // 10, n - 1) AS is_test
FROM numbered
