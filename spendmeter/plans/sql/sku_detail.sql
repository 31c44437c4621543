-- The 100 costliest (product group, SKU) pairs per contract.
, g AS (
  SELECT contract_id, product_group, sku_name,
         CAST(ROUND(SUM(dbus), 1) AS DECIMAL(38,1)) AS dbus,
         CAST(CAST((CAST(SUM(list_price_usd) * 1000000 AS HUGEINT) + COUNT(list_price_usd) * 50) // (COUNT(list_price_usd) * 100) AS DECIMAL(38,0)) / 10000 AS DECIMAL(38,4)) AS avg_list_price,
         CAST((CAST(SUM(discount_pct) * 10000 AS HUGEINT) + COUNT(*) * 5) // (COUNT(*) * 10) AS DOUBLE) / 10 AS discount_pct,
         CAST(ROUND(SUM(list_cost_usd), 2) AS DECIMAL(38,2)) AS list_cost_usd,
         CAST(ROUND(SUM(contract_cost_usd), 2) AS DECIMAL(38,2)) AS contract_cost_usd
  FROM priced_usage GROUP BY ALL
), r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY contract_id ORDER BY contract_cost_usd DESC NULLS LAST,
         product_group ASC NULLS LAST, sku_name ASC NULLS LAST) AS INTEGER) AS rank FROM g
)
SELECT contract_id, rank, product_group, sku_name, dbus, avg_list_price, discount_pct, list_cost_usd, contract_cost_usd
FROM r WHERE rank <= 100
