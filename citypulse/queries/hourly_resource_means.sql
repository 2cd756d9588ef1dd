WITH l AS (
  SELECT DISTINCT ON (file_path, line_no) string_split_regex(trim(line), '\s+') AS p FROM log_lines
  WHERE regexp_extract(file_path, '([^/]+)$', 1) LIKE 'proc.txt%'
)
SELECT p[1] AS server,
       date_trunc('hour', CASE WHEN regexp_matches(coalesce(p[5], ''), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$')
                               THEN TRY_CAST(p[5] AS TIMESTAMP) END) AS hour,
       count(*) AS samples, avg(TRY_CAST(p[2] AS DOUBLE)) AS cpu_mean, avg(TRY_CAST(p[3] AS DOUBLE)) AS mem_mean
FROM l GROUP BY ALL
