-- Spend per contract and usage day.
SELECT contract_id, usage_date, SUM(contract_cost_usd) AS daily_spend, SUM(list_cost_usd) AS daily_list_cost,
       SUM(dbus) AS dbus
FROM priced_usage GROUP BY ALL
