SELECT subzone_id,
       round(population / shape_area * 1000000.0, 3) AS density,
       CASE WHEN population IS NULL THEN 5
            WHEN round(population / shape_area * 1000000.0, 3) <= 10000 THEN 1
            WHEN round(population / shape_area * 1000000.0, 3) <= 20000 THEN 2
            WHEN round(population / shape_area * 1000000.0, 3) <= 30000 THEN 3
            WHEN round(population / shape_area * 1000000.0, 3) <= 40000 THEN 4 ELSE 5 END AS density_score,
       CASE WHEN age_counts IS NULL OR list_count(age_counts[1:6]) < len(age_counts[1:6]) THEN NULL
            ELSE CAST(list_sum(age_counts[1:6]) AS BIGINT) END AS young,
       CASE WHEN age_counts IS NULL OR list_count(age_counts[7:12]) < len(age_counts[7:12]) THEN NULL
            ELSE CAST(list_sum(age_counts[7:12]) AS BIGINT) END AS middle,
       CASE WHEN age_counts IS NULL OR list_count(age_counts[13:18]) < len(age_counts[13:18]) THEN NULL
            ELSE CAST(list_sum(age_counts[13:18]) AS BIGINT) END AS old
FROM subzones
