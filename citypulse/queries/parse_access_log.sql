WITH l AS (
  SELECT DISTINCT ON (file_path, line_no) file_path, line_no, host, string_split_regex(trim(line), '\s+') AS p
  FROM log_lines WHERE regexp_extract(file_path, '([^/]+)$', 1) LIKE 'access.log%'
)
SELECT file_path, line_no, host, TRY_CAST(p[1] || ' ' || p[2] AS TIMESTAMP) AS ts, p[5] AS url,
       TRY_CAST(p[6] AS INTEGER) AS status, CASE WHEN p[7] = '-' THEN NULL ELSE TRY_CAST(p[7] AS DOUBLE) END AS seconds
FROM l
WHERE len(p) >= 8 AND regexp_matches(p[1] || ' ' || p[2], '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
  AND TRY_CAST(p[1] || ' ' || p[2] AS TIMESTAMP) IS NOT NULL
