WITH r AS (
  SELECT DISTINCT ON (link_id, polled_at) link_id, polled_at, road_name, speed_band,
         TRY_CAST(string_split(trim(location), ' ')[3] AS DOUBLE) AS end_lat,
         TRY_CAST(string_split(trim(location), ' ')[4] AS DOUBLE) AS end_lon
  FROM road_speeds WHERE road_category IN ('B', 'C', 'D')
), numbered AS (
  SELECT *, lead(polled_at) OVER w AS next_at,
         row_number() OVER w - row_number() OVER (PARTITION BY link_id, speed_band <= 2 ORDER BY polled_at) AS run
  FROM r WINDOW w AS (PARTITION BY link_id ORDER BY polled_at)
), near AS (
  SELECT DISTINCT r.link_id, r.polled_at
  FROM r JOIN road_incidents i ON i.polled_at = r.polled_at
  WHERE 2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(i.lat - r.end_lat) / 2), 2)
        + cos(radians(r.end_lat)) * cos(radians(i.lat)) * pow(sin(radians(i.lon - r.end_lon) / 2), 2)))) < 1000
)
SELECT link_id, min(polled_at) AS started_at, max(polled_at) AS last_slow_at,
       CASE WHEN count(next_at) = count(*) THEN max(next_at) END AS cleared_at,
       first(road_name ORDER BY polled_at) AS road_name, count(*) AS readings,
       CAST(min(speed_band) AS INTEGER) AS worst_band,
       count(*) FILTER (WHERE (link_id, polled_at) IN (SELECT (link_id, polled_at) FROM near)) AS incident_readings
FROM numbered WHERE speed_band <= 2 GROUP BY link_id, run
