WITH l AS (
  SELECT DISTINCT link_id, location,
         TRY_CAST(string_split(trim(location), ' ')[3] AS DOUBLE) AS lat,
         TRY_CAST(string_split(trim(location), ' ')[4] AS DOUBLE) AS lon
  FROM road_speeds
), g AS (
  SELECT DISTINCT object_id, street, lat, lon FROM places WHERE feed = 'gantry'
), d AS (
  SELECT l.link_id, l.location, g.object_id AS gantry_id, g.street AS gantry_road,
         2 * 6371000.0 * asin(sqrt(least(1.0,
            pow(sin(radians(g.lat - l.lat) / 2), 2)
            + cos(radians(l.lat)) * cos(radians(g.lat)) * pow(sin(radians(g.lon - l.lon) / 2), 2)))) AS distance_m
  FROM l, g
)
SELECT * FROM d WHERE distance_m < 1000
