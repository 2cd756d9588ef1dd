WITH a AS (
  SELECT case_id, CASE WHEN strpos(summary2, 'FatCause:') > 0
                       THEN trim(substr(summary2, strpos(summary2, 'FatCause:') + 9)) END AS c
  FROM accident_reports
)
SELECT case_id, CASE WHEN c = 'Others' THEN 'Other' WHEN c = '' THEN NULL ELSE c END AS cause FROM a
