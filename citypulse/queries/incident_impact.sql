WITH seen AS (
  SELECT regexp_replace(message, '^\(\d{1,2}/\d{1,2}\)\d{2}:\d{2} ', '') AS description, lat, lon,
         min(polled_at) AS first_seen, max(polled_at) AS last_seen
  FROM road_incidents GROUP BY ALL),
readings AS (
  SELECT DISTINCT link_id, polled_at, speed_band, radians(split_part(location, ' ', 3)::DOUBLE) AS phi,
         radians(split_part(location, ' ', 4)::DOUBLE) AS theta
  FROM road_speeds),
links AS (
  SELECT s.*, link_id, arg_max_null(speed_band, polled_at) FILTER (polled_at < first_seen) AS before,
         avg(speed_band) FILTER (polled_at BETWEEN first_seen AND last_seen) AS during
  FROM seen s JOIN readings r
    ON 2 * 6371000 * asin(sqrt(sin((radians(lat) - phi) / 2) ** 2
       + cos(phi) * cos(radians(lat)) * sin((radians(lon) - theta) / 2) ** 2)) < 1000
  GROUP BY ALL)
SELECT description, lat, lon, first_seen, last_seen, count(*) AS links, avg(before) AS band_before,
       avg(during) AS band_during, avg(before) - avg(during) AS slowdown
FROM links WHERE before IS NOT NULL AND during IS NOT NULL
GROUP BY ALL
