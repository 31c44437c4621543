-- Spend per account and month, each record counted by one of its priced rows, beside the sum over all of them.
, starts AS (SELECT DISTINCT contract_id AS id, contract_start AS first_day FROM valid_contracts),
ranked AS (
  SELECT f.*, CAST(f.list_cost * (1 - f.applied_discount) AS DECIMAL(38,16)) AS cost,
         row_number() OVER (
           PARTITION BY f.record_id
           ORDER BY s.first_day, f.contract_id, f.price_start_time DESC, f.list_price_usd NULLS LAST, f.applied_discount DESC
         ) = 1 AS counted
  FROM priced_full f JOIN starts s ON s.id = f.contract_id
)
SELECT account_id, CAST(date_trunc('month', usage_date) AS DATE) AS month,
       count(*) FILTER (counted) AS records,
       sum(usage_quantity) FILTER (counted) AS dbus,
       sum(list_cost) FILTER (counted) AS list_cost_usd,
       sum(cost) FILTER (counted) AS contract_cost_usd,
       sum(cost) AS reported_usd,
       sum(cost) - sum(cost) FILTER (counted) AS difference_usd
FROM ranked
GROUP BY ALL
