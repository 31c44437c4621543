-- Average price paid per unit of each SKU across contracts.
, s AS (
  SELECT sku_name, SUM(CASE WHEN contract_cost_usd IS NOT NULL THEN dbus END) AS dbus,
         SUM(contract_cost_usd) AS contract_cost_usd, COUNT(DISTINCT contract_id) AS contracts
  FROM priced_usage GROUP BY sku_name
)
SELECT sku_name, dbus, contract_cost_usd,
       CAST(ROUND(CAST(contract_cost_usd AS DOUBLE) / NULLIF(CAST(dbus AS DOUBLE), 0), 6) AS DECIMAL(38,6)) AS avg_paid_per_unit,
       contracts
FROM s
