WITH k AS (
  SELECT 'property_sales' AS table_name, trim(id) AS key_value, md5(CAST(to_json(s) AS VARCHAR)) AS r FROM property_sales s
  UNION ALL SELECT 'property_rentals', trim(id), md5(CAST(to_json(r) AS VARCHAR)) FROM property_rentals r
  UNION ALL SELECT 'places', feed || ':' || CAST(object_id AS VARCHAR), md5(CAST(to_json(p) AS VARCHAR)) FROM places p
)
SELECT table_name, key_value, count(*) AS rows, count(DISTINCT r) AS distinct_rows FROM k
GROUP BY ALL HAVING count(*) > 1 OR key_value IS NULL
