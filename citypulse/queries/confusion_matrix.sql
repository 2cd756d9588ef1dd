SELECT decision, predicted_decision, count(*) AS customers
FROM (SELECT DISTINCT id, decision, predicted_decision FROM bank_customers)
WHERE decision IS NOT NULL AND predicted_decision IS NOT NULL
GROUP BY ALL
