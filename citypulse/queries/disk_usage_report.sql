WITH l AS (
  SELECT DISTINCT ON (file_path, line_no) file_path, line_no, line FROM log_lines
  WHERE regexp_extract(file_path, '([^/]+)$', 1) LIKE 'disk.txt%'
), h AS (
  SELECT file_path, line_no, line,
         regexp_matches(line, '^\s*===\s*(\S+)\s+(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})\s*===\s*$') AS is_header
  FROM l
), tagged AS (
  SELECT *, sum(CASE WHEN is_header THEN 1 ELSE 0 END) OVER (PARTITION BY file_path ORDER BY line_no) AS grp
  FROM h
), heads AS (
  SELECT file_path, grp,
         regexp_extract(line, '^\s*===\s*(\S+)\s+(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})\s*===\s*$', 1) AS host,
         CAST(regexp_extract(line, '^\s*===\s*(\S+)\s+(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})\s*===\s*$', 2) || ':00' AS TIMESTAMP) AS report_time
  FROM tagged WHERE is_header
), uses AS (
  SELECT t.file_path, t.line_no, hd.host, hd.report_time,
         regexp_extract(t.line, '(\d+)%\s+(\S+)\s*$', 2) AS mount,
         CAST(regexp_extract(t.line, '(\d+)%\s+(\S+)\s*$', 1) AS INTEGER) AS used_pct
  FROM tagged t JOIN heads hd USING (file_path, grp)
  WHERE NOT t.is_header AND regexp_matches(t.line, '(\d+)%\s+(\S+)\s*$')
)
SELECT host, report_time, mount, used_pct,
       CASE WHEN used_pct < 75 THEN 'green' WHEN used_pct < 90 THEN 'amber' ELSE 'red' END AS status
FROM uses
QUALIFY row_number() OVER (PARTITION BY host, report_time, mount ORDER BY file_path DESC, line_no DESC) = 1
