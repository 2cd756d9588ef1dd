SELECT case_id,
       CAST(CASE
         WHEN len(list_distinct(regexp_extract_all(coalesce(summary, ''), '#\d'))) > 0
           THEN len(list_distinct(regexp_extract_all(coalesce(summary, ''), '#\d')))
         WHEN regexp_matches(lower(coalesce(title, '')), 'employees|workers|mechanics|electricians|firefighters|drivers|operators') THEN 2
         WHEN regexp_matches(lower(coalesce(title, '')), 'employee|worker|mechanic|electrician|firefighter|driver|engineer|operator|technician|owner') THEN 1
         WHEN regexp_matches(lower(coalesce(summary, '')), 'employees|workers|mechanics|electricians|firefighters|drivers|operators') THEN 2
         WHEN regexp_matches(lower(coalesce(summary, '')), 'employee|worker|mechanic|electrician|firefighter|driver|engineer|operator|technician|owner') THEN 1
         ELSE 0 END AS INTEGER) AS victims
FROM accident_reports
