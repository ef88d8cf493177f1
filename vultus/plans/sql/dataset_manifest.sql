-- Every file of the image collection with folder, name and depth, in listing order.
WITH p AS (
    SELECT path, length, regexp_extract(path, '^([^/]*/+[^/]+/[^/]+/[^/]+)', 1) AS root FROM face_files
),
r AS (SELECT *, substr(path, length(root) + 2) AS rel FROM p),
parts AS (
    SELECT *, length(rel) - length(replace(rel, '/', '')) AS depth, string_split(rel, '/') AS segs FROM r
),
named AS (
    SELECT path, length, root, depth::INTEGER AS depth,
           CASE WHEN depth >= 1 THEN segs[1] END AS folder, segs[len(segs)] AS file_name
    FROM parts
),
numbered AS (
    SELECT *, CASE WHEN regexp_full_match(folder, 's[0-9]+') THEN TRY_CAST(substr(folder, 2) AS INTEGER) END AS subject_no
    FROM named
)
SELECT path, row_number() OVER (ORDER BY root, subject_no NULLS LAST, folder, file_name) AS position,
       folder, file_name, subject_no, depth, length
FROM numbered
