WITH r AS (
  SELECT subzone_id,
         CASE WHEN coalesce(list_sum(dengue_cluster_areas), 0) = 0 THEN 0.0
              ELSE shape_area / list_sum(dengue_cluster_areas) END AS dengue_ratio,
         CASE WHEN coalesce(list_sum(malaria_cluster_areas), 0) = 0 THEN 0.0
              ELSE shape_area / list_sum(malaria_cluster_areas) END AS malaria_ratio
  FROM subzones
)
SELECT subzone_id, dengue_ratio, malaria_ratio, (dengue_ratio + malaria_ratio) / 2 AS mean_ratio,
       CASE WHEN (dengue_ratio + malaria_ratio) / 2 <= 1 THEN 5
            WHEN (dengue_ratio + malaria_ratio) / 2 <= 5 THEN 4
            WHEN (dengue_ratio + malaria_ratio) / 2 <= 15 THEN 3
            WHEN (dengue_ratio + malaria_ratio) / 2 <= 50 THEN 2 ELSE 1 END AS health_score
FROM r
