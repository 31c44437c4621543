-- Monthly spend per product group with the change from the previous calendar month.
, m AS (
  SELECT contract_id, product_group, CAST(date_trunc('month', usage_date) AS DATE) AS month, SUM(contract_cost_usd) AS spend
  FROM priced_usage GROUP BY ALL
), j AS (
  SELECT m.*, p.spend AS prev_spend FROM m LEFT JOIN m p
    ON p.contract_id = m.contract_id AND p.product_group IS NOT DISTINCT FROM m.product_group
   AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
)
SELECT contract_id, product_group, month, spend, prev_spend,
       ROUND(CAST(100 * (spend - prev_spend) AS DOUBLE) / NULLIF(CAST(prev_spend AS DOUBLE), 0), 2) AS growth_pct
FROM j
