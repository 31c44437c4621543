-- Spend by ISO weekday with the number of active days.
SELECT contract_id, CAST(isodow(usage_date) AS INTEGER) AS weekday, SUM(contract_cost_usd) AS contract_cost_usd,
       COUNT(DISTINCT usage_date) AS active_days
FROM priced_usage GROUP BY ALL
