WITH p AS (
  SELECT *, CASE WHEN upper(trim(unit)) IN ('', 'NULL') THEN NULL ELSE trim(unit) END AS u,
         CASE WHEN upper(trim(building)) IN ('', 'NULL') THEN NULL ELSE trim(building) END AS b,
         CASE WHEN upper(trim(street)) IN ('', 'NULL') THEN NULL ELSE trim(street) END AS s,
         CASE WHEN upper(trim(floor)) IN ('', 'NULL') THEN NULL ELSE '#' || trim(floor) END AS f,
         CASE WHEN upper(trim(block)) IN ('', 'NULL') THEN NULL ELSE 'BLK' || trim(block) END AS k,
         CASE WHEN upper(trim(postcode)) IN ('', 'NULL') THEN NULL ELSE trim(postcode) END AS pc
  FROM places
  WHERE feed IN ('community_club', 'gym', 'hawker_centre', 'kindergarten', 'park', 'sports_field', 'rail_stop', 'bus_stop')
)
SELECT DISTINCT
  CASE feed WHEN 'community_club' THEN 'CC' WHEN 'gym' THEN 'GY' WHEN 'hawker_centre' THEN 'HC'
            WHEN 'kindergarten' THEN 'KG' WHEN 'park' THEN 'PA' WHEN 'sports_field' THEN 'SP' ELSE 'T' END
    || CAST(object_id AS VARCHAR) AS amenity_id,
  p.name,
  CASE feed WHEN 'community_club' THEN 'Community Club' WHEN 'gym' THEN 'Gyms' WHEN 'hawker_centre' THEN 'Hawker Centre'
            WHEN 'kindergarten' THEN 'Kinder garten' WHEN 'park' THEN 'Park' WHEN 'sports_field' THEN 'Sport' ELSE feed END AS amenity_type,
  CASE WHEN feed = 'park' THEN '' WHEN feed IN ('rail_stop', 'bus_stop') THEN p.name
       ELSE concat_ws(' ', u, b, s, f, k, pc) END AS address,
  p.lat, p.lon, z.subzone_id
FROM p JOIN subzones z ON z.code = p.subzone_code
