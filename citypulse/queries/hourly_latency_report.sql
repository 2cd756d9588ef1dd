WITH l AS (
  SELECT DISTINCT ON (file_path, line_no) file_path, line_no, line FROM log_lines
), f AS (
  SELECT regexp_extract(file_path, '([^/]+)$', 1) AS fname, string_split_regex(trim(line), '\s+') AS p FROM l
), acc AS (
  SELECT TRY_CAST(p[1] || ' ' || p[2] AS TIMESTAMP) AS ts, p[5] AS url,
         CASE WHEN p[7] = '-' THEN NULL ELSE TRY_CAST(p[7] AS DOUBLE) END AS seconds
  FROM f WHERE fname LIKE 'access.log%' AND len(p) >= 8
    AND regexp_matches(p[1] || ' ' || p[2], '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
), a AS (
  SELECT date_trunc('hour', ts) AS hour,
         coalesce(contains(url, '/portal/acct/') OR contains(url, '/portal/loggedout/') OR contains(url, '/portal/pay/'), false) AS chosen,
         seconds, false AS no_idle
  FROM acc WHERE ts IS NOT NULL
), t AS (
  SELECT date_trunc('hour', TRY_CAST(p[2] AS TIMESTAMP)) AS hour, false AS chosen, NULL::DOUBLE AS seconds,
         TRY_CAST(p[8] AS INTEGER) = 0 AS no_idle
  FROM f WHERE fname LIKE 'threads.txt%' AND regexp_matches(coalesce(p[2], ''), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$')
), g AS (
  SELECT hour, count(*) FILTER (WHERE chosen) AS hits,
         count(*) FILTER (WHERE chosen AND seconds <= 1) AS c1, count(*) FILTER (WHERE chosen AND seconds <= 2) AS c2,
         count(*) FILTER (WHERE chosen AND seconds <= 3) AS c3, count(*) FILTER (WHERE chosen AND seconds <= 5) AS c5,
         count(*) FILTER (WHERE chosen AND seconds <= 10) AS c10, count(*) FILTER (WHERE chosen AND seconds <= 15) AS c15,
         count(*) FILTER (WHERE chosen AND seconds <= 20) AS c20, count(*) FILTER (WHERE chosen AND seconds <= 25) AS c25,
         count(*) FILTER (WHERE chosen AND seconds <= 30) AS c30, count(*) FILTER (WHERE chosen AND seconds <= 35) AS c35,
         count(*) FILTER (WHERE coalesce(no_idle, false)) AS no_idle
  FROM (SELECT * FROM a UNION ALL SELECT * FROM t) GROUP BY hour
), s AS (
  SELECT hour, hits,
         round(100.0 * c1 / greatest(hits, 1), 2) AS within_1, round(100.0 * c2 / greatest(hits, 1), 2) AS within_2,
         round(100.0 * c3 / greatest(hits, 1), 2) AS within_3, round(100.0 * c5 / greatest(hits, 1), 2) AS within_5,
         round(100.0 * c10 / greatest(hits, 1), 2) AS within_10, round(100.0 * c15 / greatest(hits, 1), 2) AS within_15,
         round(100.0 * c20 / greatest(hits, 1), 2) AS within_20, round(100.0 * c25 / greatest(hits, 1), 2) AS within_25,
         round(100.0 * c30 / greatest(hits, 1), 2) AS within_30, round(100.0 * c35 / greatest(hits, 1), 2) AS within_35,
         no_idle
  FROM g
)
SELECT *,
  CASE WHEN within_25 > 95 THEN 'green' WHEN within_25 > 85 THEN 'amber' ELSE 'red' END AS status_25,
  CASE WHEN within_30 > 95 THEN 'green' WHEN within_30 > 85 THEN 'amber' ELSE 'red' END AS status_30,
  CASE WHEN within_35 > 95 THEN 'green' WHEN within_35 > 85 THEN 'amber' ELSE 'red' END AS status_35,
  CASE WHEN no_idle = 0 THEN 'green' WHEN no_idle <= 3 THEN 'amber' ELSE 'red' END AS status_no_idle
FROM s
