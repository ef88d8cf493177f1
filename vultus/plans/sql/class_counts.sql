-- Image files per subject class, absent classes counted as zero.
WITH f AS (
    SELECT path, TRY_CAST(regexp_extract(path, '/s([0-9]+)/[^/]*\.pgm$', 1) AS BIGINT) AS n FROM face_files
    WHERE regexp_matches(path, '/s[0-9]+/[^/]*\.pgm$')
),
c AS (SELECT n, count(*) AS image_count, min(path) AS first_path FROM f GROUP BY n)
SELECT s.subject_no AS class_no, 's' || s.subject_no AS subject_id, coalesce(c.image_count, 0) AS image_count,
       regexp_extract(c.first_path, '^(.*)/[^/]*$', 1) AS folder_path
FROM subjects s LEFT JOIN c ON c.n = s.subject_no
