WITH sales AS (
  SELECT DISTINCT
    TRY_CAST(nullif(nullif(upper(trim(id)), ''), 'NULL') AS BIGINT) AS id,
    TRY_CAST(nullif(nullif(upper(trim(property_id)), ''), 'NULL') AS BIGINT) AS property_id,
    TRY_CAST(nullif(nullif(upper(trim(type_code)), ''), 'NULL') AS INTEGER) AS type_code,
    TRY_CAST(nullif(nullif(upper(trim(tenure_code)), ''), 'NULL') AS INTEGER) AS tenure_code,
    TRY_CAST(nullif(nullif(upper(trim(completion_year)), ''), 'NULL') AS INTEGER) AS completion_year,
    TRY_CAST(nullif(nullif(upper(trim(subzone_id)), ''), 'NULL') AS BIGINT) AS subzone_id,
    TRY_CAST(nullif(nullif(upper(trim(lat)), ''), 'NULL') AS DOUBLE) AS lat,
    TRY_CAST(nullif(nullif(upper(trim(lon)), ''), 'NULL') AS DOUBLE) AS lon,
    CASE WHEN strftime(try_strptime(trim(txn_date), '%Y-%m-%d'), '%Y-%m-%d') = trim(txn_date)
         THEN CAST(try_strptime(trim(txn_date), '%Y-%m-%d') AS DATE) END AS txn_date
  FROM property_sales
), rentals AS (
  SELECT DISTINCT
    TRY_CAST(nullif(nullif(upper(trim(id)), ''), 'NULL') AS BIGINT) AS id,
    TRY_CAST(nullif(nullif(upper(trim(property_id)), ''), 'NULL') AS BIGINT) AS property_id,
    TRY_CAST(nullif(nullif(upper(trim(type_code)), ''), 'NULL') AS INTEGER) AS type_code,
    TRY_CAST(nullif(nullif(upper(trim(tenure_code)), ''), 'NULL') AS INTEGER) AS tenure_code,
    TRY_CAST(nullif(nullif(upper(trim(completion_year)), ''), 'NULL') AS INTEGER) AS completion_year,
    TRY_CAST(nullif(nullif(upper(trim(subzone_id)), ''), 'NULL') AS BIGINT) AS subzone_id,
    TRY_CAST(nullif(nullif(upper(trim(lat)), ''), 'NULL') AS DOUBLE) AS lat,
    TRY_CAST(nullif(nullif(upper(trim(lon)), ''), 'NULL') AS DOUBLE) AS lon,
    CASE WHEN strftime(try_strptime(trim(txn_date), '%Y-%m-%d'), '%Y-%m-%d') = trim(txn_date)
         THEN CAST(try_strptime(trim(txn_date), '%Y-%m-%d') AS DATE) END AS txn_date
  FROM property_rentals
), s AS (
  SELECT * FROM sales WHERE id IS NOT NULL AND property_id IS NOT NULL AND txn_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY txn_date DESC, id DESC) = 1
), r AS (
  SELECT * FROM rentals WHERE id IS NOT NULL AND property_id IS NOT NULL AND txn_date IS NOT NULL
    AND property_id NOT IN (SELECT property_id FROM s)
  QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY txn_date DESC, id DESC) = 1
), src AS (SELECT * FROM s UNION ALL SELECT * FROM r)
SELECT src.property_id,
       CASE WHEN type_code IN (1, 2, 7) THEN 'Private' WHEN type_code = 4 THEN 'Public' ELSE 'Landed' END AS property_class,
       CASE WHEN tenure_code = 1 THEN 'Freehold' WHEN tenure_code = 2 THEN 'Leasehold' ELSE 'Unknown' END AS tenure,
       NULL::VARCHAR AS previous_tenure, txn_date AS tenure_date, src.subzone_id, z.code AS subzone_code,
       completion_year, lat, lon
FROM src JOIN subzones z ON z.subzone_id = src.subzone_id
