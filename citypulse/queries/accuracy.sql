SELECT count(*) AS customers, 100.0 * avg(CASE WHEN decision = predicted_decision THEN 1.0 ELSE 0.0 END) AS accuracy_pct
FROM (SELECT DISTINCT id, decision, predicted_decision FROM bank_customers)
WHERE decision IS NOT NULL AND predicted_decision IS NOT NULL
