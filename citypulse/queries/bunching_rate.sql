WITH p AS (
  SELECT DISTINCT ON (poll_id) poll_id, service_no,
         CAST(polled_at AS TIMESTAMP) AS polled_at,
         CAST(substr(eta_1, 1, 19) AS TIMESTAMP) AS e1,
         CAST(substr(eta_2, 1, 19) AS TIMESTAMP) AS e2
  FROM arrival_polls
  WHERE length(polled_at) = 26 AND length(eta_1) = 25 AND length(eta_2) = 25 AND length(eta_3) = 25
    AND TRY_CAST(polled_at AS TIMESTAMP) IS NOT NULL
    AND TRY_CAST(substr(eta_1,1,19) AS TIMESTAMP) IS NOT NULL
    AND TRY_CAST(substr(eta_2,1,19) AS TIMESTAMP) IS NOT NULL
    AND TRY_CAST(substr(eta_3,1,19) AS TIMESTAMP) IS NOT NULL
), b AS (
  SELECT date_diff('second', e1, e2) AS gap,
         CAST(polled_at AS TIME) AS t
  FROM p
), banded AS (
  SELECT CASE WHEN t >= TIME '06:30:00' AND t <= TIME '08:30:00' THEN 'am_peak'
              WHEN t > TIME '08:30:00' AND t < TIME '17:00:00' THEN 'am_offpeak'
              WHEN t >= TIME '17:00:00' AND t <= TIME '19:00:00' THEN 'pm_peak'
              WHEN t > TIME '19:00:00' AND t < TIME '23:59:59' THEN 'pm_offpeak' END AS band,
         gap
  FROM b
), lim AS (
  SELECT * FROM (VALUES ('am_peak', 240), ('am_offpeak', 1800), ('pm_peak', 420), ('pm_offpeak', 780)) v(band, limit_s)
)
SELECT lim.band, count(banded.gap) AS polls,
       count(*) FILTER (WHERE banded.gap < lim.limit_s) AS bunched,
       coalesce(count(*) FILTER (WHERE banded.gap < lim.limit_s) / nullif(count(banded.gap), 0), 0.0) AS rate
FROM lim LEFT JOIN banded ON banded.band = lim.band
GROUP BY lim.band ORDER BY lim.band
