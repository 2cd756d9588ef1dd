WITH sales AS (
  SELECT DISTINCT
    TRY_CAST(nullif(nullif(upper(trim(id)), ''), 'NULL') AS BIGINT) AS id,
    TRY_CAST(nullif(nullif(upper(trim(property_id)), ''), 'NULL') AS BIGINT) AS property_id,
    TRY_CAST(nullif(nullif(upper(trim(type_code)), ''), 'NULL') AS INTEGER) AS type_code,
    TRY_CAST(nullif(nullif(upper(trim(subzone_id)), ''), 'NULL') AS BIGINT) AS subzone_id,
    CAST(round(TRY_CAST(nullif(nullif(upper(trim(price_psf)), ''), 'NULL') AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) AS price_psf,
    CASE WHEN strftime(try_strptime(trim(txn_date), '%Y-%m-%d'), '%Y-%m-%d') = trim(txn_date)
         THEN CAST(try_strptime(trim(txn_date), '%Y-%m-%d') AS DATE) END AS txn_date
  FROM property_sales
), rentals AS (
  SELECT DISTINCT
    TRY_CAST(nullif(nullif(upper(trim(id)), ''), 'NULL') AS BIGINT) AS id,
    TRY_CAST(nullif(nullif(upper(trim(property_id)), ''), 'NULL') AS BIGINT) AS property_id,
    TRY_CAST(nullif(nullif(upper(trim(type_code)), ''), 'NULL') AS INTEGER) AS type_code,
    TRY_CAST(nullif(nullif(upper(trim(subzone_id)), ''), 'NULL') AS BIGINT) AS subzone_id,
    CASE WHEN strftime(try_strptime(trim(txn_date), '%Y-%m-%d'), '%Y-%m-%d') = trim(txn_date)
         THEN CAST(try_strptime(trim(txn_date), '%Y-%m-%d') AS DATE) END AS txn_date
  FROM property_rentals
), s AS (SELECT * FROM sales WHERE id IS NOT NULL AND property_id IS NOT NULL AND txn_date IS NOT NULL),
ls AS (
  SELECT property_id, type_code, subzone_id FROM s
  QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY txn_date DESC, id DESC) = 1
), lr AS (
  SELECT property_id, type_code, subzone_id FROM rentals
  WHERE id IS NOT NULL AND property_id IS NOT NULL AND txn_date IS NOT NULL AND property_id NOT IN (SELECT property_id FROM ls)
  QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY txn_date DESC, id DESC) = 1
), dim AS (
  SELECT src.property_id, src.subzone_id,
         CASE WHEN type_code IN (1, 2, 7) THEN 'Private' WHEN type_code = 4 THEN 'Public' ELSE 'Landed' END AS property_class
  FROM (SELECT * FROM ls UNION ALL SELECT * FROM lr) src JOIN subzones z ON z.subzone_id = src.subzone_id
)
SELECT dim.subzone_id, CAST(year(s.txn_date) AS INTEGER) AS year, dim.property_class,
       make_date(year(s.txn_date), 1, 1) AS date_key, count(s.price_psf) AS sales,
       avg(CAST(s.price_psf AS DOUBLE)) AS avg_price_psf
FROM s JOIN dim USING (property_id)
WHERE s.price_psf IS NOT NULL
GROUP BY ALL
