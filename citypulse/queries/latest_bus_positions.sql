WITH p AS (
  SELECT service_no, TRY_CAST(polled_at AS TIMESTAMP) AS t, lat_1, lon_1, lat_2, lon_2, lat_3, lon_3
  FROM arrival_polls WHERE length(polled_at) IN (19, 26)
), newest AS (
  SELECT service_no, max(t) AS t FROM p WHERE t IS NOT NULL GROUP BY service_no
), at_newest AS (
  SELECT p.* FROM p JOIN newest USING (service_no, t)
), buses AS (
  SELECT service_no, t, lat_1 AS lat, lon_1 AS lon FROM at_newest
  UNION ALL SELECT service_no, t, lat_2, lon_2 FROM at_newest
  UNION ALL SELECT service_no, t, lat_3, lon_3 FROM at_newest
)
SELECT DISTINCT service_no, t AS polled_at, lat, lon FROM buses WHERE lat IS NOT NULL AND lat <> 0.0
