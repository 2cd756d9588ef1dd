WITH ids AS (SELECT DISTINCT CAST(subzone_id AS VARCHAR) AS v FROM subzones),
codes AS (SELECT DISTINCT trim(code) AS v FROM subzones),
c AS (
  SELECT 'property_sales.subzone_id->subzones.subzone_id' AS relation, trim(subzone_id) AS v, 'id' AS k FROM property_sales
  UNION ALL SELECT 'property_rentals.subzone_id->subzones.subzone_id', trim(subzone_id), 'id' FROM property_rentals
  UNION ALL SELECT 'places.subzone_code->subzones.code', trim(subzone_code), 'code' FROM places
)
SELECT relation, v AS child_value, count(*) AS rows FROM c
WHERE v IS NOT NULL AND v <> '' AND upper(v) <> 'NULL'
  AND ((k = 'id' AND v NOT IN (SELECT v FROM ids)) OR (k = 'code' AND v NOT IN (SELECT v FROM codes)))
GROUP BY ALL
