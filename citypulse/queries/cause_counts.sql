WITH a AS (
  SELECT CASE WHEN strpos(summary2, 'FatCause:') > 0 THEN trim(substr(summary2, strpos(summary2, 'FatCause:') + 9)) END AS c
  FROM accident_reports
), l AS (
  SELECT CASE WHEN c = 'Others' THEN 'Other' WHEN c = '' THEN NULL ELSE c END AS cause FROM a
), tax AS (
  SELECT * FROM (VALUES ('Fall from height', 'Fall'), ('Struck by object', 'Struck'), ('Crushed by load', 'Struck'),
    ('Caught in machinery', 'Caught'), ('Trench collapse', 'Caught'), ('Electrocution', 'Energy'),
    ('Fire and explosion', 'Energy'), ('Heat exposure', 'Exposure'), ('Vehicle collision', 'Transport'),
    ('Other', 'Other')) v(cause, general_cause)
)
SELECT cause, general_cause, count(*) AS reports FROM l JOIN tax USING (cause) GROUP BY ALL
