WITH l AS (
  SELECT DISTINCT link_id, polled_at,
         TRY_CAST(string_split(trim(location), ' ')[3] AS DOUBLE) AS lat,
         TRY_CAST(string_split(trim(location), ' ')[4] AS DOUBLE) AS lon
  FROM road_speeds
  WHERE road_category IN ('B', 'C', 'D') AND speed_band <= 2
), d AS (
  SELECT l.link_id, l.polled_at, i.position, i.type AS incident_type,
         2 * 6371000.0 * asin(sqrt(least(1.0,
            pow(sin(radians(i.lat - l.lat) / 2), 2)
            + cos(radians(l.lat)) * cos(radians(i.lat)) * pow(sin(radians(i.lon - l.lon) / 2), 2)))) AS distance_m
  FROM l JOIN road_incidents i ON i.polled_at = l.polled_at
)
SELECT link_id, polled_at, position, incident_type, distance_m
FROM d WHERE distance_m < 1000
QUALIFY row_number() OVER (PARTITION BY link_id, polled_at ORDER BY distance_m, position) = 1
