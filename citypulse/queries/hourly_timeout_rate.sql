WITH l AS (
  SELECT DISTINCT ON (file_path, line_no) line FROM log_lines
  WHERE regexp_extract(file_path, '([^/]+)$', 1) LIKE 'app.log%'
), h AS (
  SELECT TRY_CAST(substr(line, 1, 13) || ':00:00' AS TIMESTAMP) AS hour, lower(line) AS l FROM l
), g AS (
  SELECT hour, count(*) FILTER (WHERE contains(l, 'docrendergateway') AND contains(l, 'docrender_readtimeout_fault')) AS errors,
         count(*) FILTER (WHERE contains(l, 'statementexport_begin')) AS starts
  FROM h WHERE hour IS NOT NULL GROUP BY hour
)
SELECT hour, errors, starts, CAST(trunc(errors * 100.0 / greatest(starts, 1) * 100) / 100 AS DECIMAL(12, 2)) AS rate FROM g
