-- Monthly change in spend by SKU, split into quantity, price and newly used SKUs.
, monthly AS (
  SELECT contract_id, sku_name, CAST(date_trunc('month', usage_date) AS DATE) AS month,
         CAST(COALESCE(sum(dbus), 0) AS DOUBLE) AS q, sum(contract_cost_usd) AS c
  FROM priced_usage WHERE contract_cost_usd IS NOT NULL GROUP BY ALL
), span AS (
  SELECT contract_id, min(month) AS first, max(month) AS last FROM monthly GROUP BY contract_id
), months AS (
  SELECT contract_id, CAST(m AS DATE) AS month
  FROM span, generate_series(CAST(first + INTERVAL 1 MONTH AS TIMESTAMP), CAST(last AS TIMESTAMP), INTERVAL 1 MONTH) AS s(m)
), skus AS (SELECT DISTINCT contract_id, sku_name FROM monthly),
pairs AS (
  SELECT contract_id, months.month, COALESCE(now.q, 0) AS q, COALESCE(now.c, 0) AS c, COALESCE(old.q, 0) AS q0, COALESCE(old.c, 0) AS c0
  FROM months JOIN skus USING (contract_id)
  LEFT JOIN monthly now USING (contract_id, sku_name, month)
  LEFT JOIN monthly old ON old.contract_id = months.contract_id AND old.sku_name = skus.sku_name AND old.month = months.month - INTERVAL 1 MONTH
), parts AS (
  SELECT *, CASE WHEN q0 > 0 THEN CAST(CASE WHEN q = q0 THEN c0 ELSE CAST(CAST(c0 AS DOUBLE) * q / q0 AS DECIMAL(37,16)) END AS DECIMAL(37,16)) END AS kept
  FROM pairs
)
SELECT contract_id, month,
       round(sum(c - c0), 2) AS change_usd,
       round(COALESCE(sum(kept - c0), 0), 2) AS volume_usd,
       round(COALESCE(sum(c - kept), 0), 2) AS price_usd,
       round(COALESCE(sum(c - c0) FILTER (q0 <= 0), 0), 2) AS new_usd
FROM parts GROUP BY contract_id, month
