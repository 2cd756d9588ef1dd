SELECT case_id,
       regexp_extract_all(coalesce(summary, ''),
         '(?i)(?:January|February|March|April|May|June|July|August|September|October|November|December)\s+\d{2}\s+\d{4}') AS dates
FROM accident_reports
