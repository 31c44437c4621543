-- Spend-weighted discount per product group next to the plain row average.
, g AS (
  SELECT contract_id, product_group, SUM(list_cost_usd) AS list_cost_usd, SUM(contract_cost_usd) AS contract_cost_usd,
         CAST(SUM(discount_pct) * 10000 AS HUGEINT) AS s4, COUNT(*) AS n
  FROM priced_usage GROUP BY ALL
)
SELECT contract_id, product_group, list_cost_usd, contract_cost_usd,
       ROUND(100.0 * (1.0 - CAST(contract_cost_usd AS DOUBLE) / NULLIF(CAST(list_cost_usd AS DOUBLE), 0)), 2) AS effective_discount_pct,
       CAST((2 * s4 + n) // (2 * n) AS DOUBLE) / 100 AS row_avg_discount_pct
FROM g
