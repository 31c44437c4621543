-- Spend per product group with mean discount and share of the contract total.
, g AS (
  SELECT contract_id, product_group, SUM(dbus) AS d, SUM(list_cost_usd) AS l, SUM(contract_cost_usd) AS s,
         CAST(SUM(discount_pct) * 10000 AS HUGEINT) AS s4, COUNT(*) AS n
  FROM priced_usage GROUP BY ALL
)
SELECT contract_id, product_group,
       CAST(ROUND(d, 1) AS DECIMAL(38,1)) AS dbus,
       CAST(ROUND(l, 2) AS DECIMAL(38,2)) AS list_cost_usd,
       CAST(ROUND(s, 2) AS DECIMAL(38,2)) AS contract_cost_usd,
       CAST((s4 + n * 5) // (n * 10) AS DOUBLE) / 10 AS avg_discount_pct,
       ROUND(CAST(100 * s AS DOUBLE) / NULLIF(CAST(SUM(s) OVER (PARTITION BY contract_id) AS DOUBLE), 0), 2) AS pct_of_total
FROM g
