WITH l AS (
  SELECT DISTINCT ON (link_id, polled_at) link_id, polled_at, road_name, road_category, speed_band,
         min_speed, max_speed,
         TRY_CAST(string_split(trim(location), ' ')[3] AS DOUBLE) AS end_lat,
         TRY_CAST(string_split(trim(location), ' ')[4] AS DOUBLE) AS end_lon
  FROM road_speeds WHERE road_category IN ('B', 'C', 'D') AND speed_band <= 2
), i AS (
  SELECT l.link_id, l.polled_at, r.type, r.message, r.lat, r.lon, r.position
  FROM l JOIN road_incidents r ON r.polled_at = l.polled_at
  WHERE 2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(r.lat - l.end_lat) / 2), 2)
        + cos(radians(l.end_lat)) * cos(radians(r.lat)) * pow(sin(radians(r.lon - l.end_lon) / 2), 2)))) < 1000
  QUALIFY row_number() OVER (PARTITION BY l.link_id, l.polled_at ORDER BY r.position DESC) = 1
), gs AS (
  SELECT DISTINCT object_id, district, street, lat, lon FROM places WHERE feed = 'gantry'
), g AS (
  SELECT l.link_id, l.polled_at, gs.district, gs.street, gs.lat, gs.lon
  FROM l JOIN gs ON 2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(gs.lat - l.end_lat) / 2), 2)
        + cos(radians(l.end_lat)) * cos(radians(gs.lat)) * pow(sin(radians(gs.lon - l.end_lon) / 2), 2)))) < 1000
  QUALIFY row_number() OVER (PARTITION BY l.link_id, l.polled_at ORDER BY gs.object_id DESC) = 1
)
SELECT l.link_id, l.polled_at, l.road_name, l.road_category, l.speed_band, l.min_speed, l.max_speed,
       l.end_lat, l.end_lon, i.type AS incident_type, i.message AS incident_message,
       i.lat AS incident_lat, i.lon AS incident_lon, g.district AS gantry_district,
       g.street AS gantry_road, g.lat AS gantry_lat, g.lon AS gantry_lon
FROM l LEFT JOIN i USING (link_id, polled_at) LEFT JOIN g USING (link_id, polled_at)
