-- Spend and quantity per contract, month and product group.
SELECT contract_id, CAST(date_trunc('month', usage_date) AS DATE) AS month, product_group,
       CAST(ROUND(SUM(contract_cost_usd), 2) AS DECIMAL(38,2)) AS contract_cost_usd,
       CAST(ROUND(SUM(dbus), 1) AS DECIMAL(38,1)) AS dbus
FROM priced_usage GROUP BY ALL
