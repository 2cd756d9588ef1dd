WITH p AS (
  SELECT DISTINCT ON (poll_id) poll_id, service_no, CAST(polled_at AS TIMESTAMP) AS polled_at,
         date_diff('second', CAST(substr(eta_2, 1, 19) AS TIMESTAMP), CAST(substr(eta_3, 1, 19) AS TIMESTAMP)) AS gap_2,
         date_diff('second', CAST(substr(eta_1, 1, 19) AS TIMESTAMP), CAST(substr(eta_2, 1, 19) AS TIMESTAMP)) AS gap
  FROM arrival_polls
  WHERE length(polled_at) = 26 AND length(eta_1) = 25 AND length(eta_2) = 25 AND length(eta_3) = 25
    AND TRY_CAST(polled_at AS TIMESTAMP) IS NOT NULL AND TRY_CAST(substr(eta_1, 1, 19) AS TIMESTAMP) IS NOT NULL
    AND TRY_CAST(substr(eta_2, 1, 19) AS TIMESTAMP) IS NOT NULL AND TRY_CAST(substr(eta_3, 1, 19) AS TIMESTAMP) IS NOT NULL
), b AS (
  SELECT *, CAST(polled_at AS DATE) AS poll_date, CAST(polled_at AS TIME) AS t FROM p
), banded AS (
  SELECT *,
         CASE WHEN t >= TIME '06:30:00' AND t <= TIME '08:30:00' THEN 'am_peak'
              WHEN t > TIME '08:30:00' AND t < TIME '17:00:00' THEN 'am_offpeak'
              WHEN t >= TIME '17:00:00' AND t <= TIME '19:00:00' THEN 'pm_peak'
              WHEN t > TIME '19:00:00' AND t < TIME '23:59:59' THEN 'pm_offpeak' END AS band
  FROM b
), texts AS (
  SELECT service_no, polled_at AS since, direction, band, range
  FROM bus_schedules UNPIVOT INCLUDE NULLS (range FOR band IN (am_peak, am_offpeak, pm_peak, pm_offpeak))
), matched AS (
  SELECT b.*, t.range FROM banded b JOIN texts t ON t.service_no = b.service_no AND t.band = b.band
         AND t.since <= b.polled_at
  QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY since DESC, direction DESC, range DESC NULLS LAST) = 1
), gaps AS (
  SELECT service_no, poll_date, band, unnest([gap, gap_2]) AS h,
         (CAST(split_part(range, '-', 1) AS DOUBLE) + CAST(split_part(range, '-', 2) AS DOUBLE)) / 2 AS scheduled
  FROM matched WHERE regexp_full_match(range, '[0-9]+-[0-9]+')
)
SELECT service_no, poll_date, band, count(*) AS headways, sum(h * h) / (120 * sum(h)) AS wait_min,
       avg(scheduled) / 2 AS scheduled_wait_min, sum(h * h) / (120 * sum(h)) - avg(scheduled) / 2 AS excess_min
FROM gaps WHERE h > 0 GROUP BY ALL
