SELECT DISTINCT id,
       CASE WHEN sex = 'M' THEN 0.7 WHEN mstatus = 'married' THEN 0.2 ELSE 0.4 END AS gender_score,
       CASE WHEN occupation IN ('IT', 'construct', 'finance') THEN 0.6 WHEN occupation = 'medicine' THEN 0.7
            WHEN occupation IN ('education', 'government', 'manuf') THEN 0.4 WHEN occupation = 'retired' THEN 0.1
            ELSE 0.8 END AS occupation_score,
       CASE WHEN education = 'postgrad' THEN 0.5 WHEN education = 'professional' THEN 0.7
            WHEN education = 'secondary' THEN -0.3 ELSE -0.2 END AS education_score
FROM bank_customers
