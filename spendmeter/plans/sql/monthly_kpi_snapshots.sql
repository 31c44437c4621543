-- Month-end spend to date and percent consumed per started contract.
, e AS (
  SELECT *, LEAST(contract_end, {{as_of}}) AS last_day FROM valid_contracts WHERE contract_start <= {{as_of}}
), months AS (
  SELECT e.contract_id, e.contract_amount_usd, e.last_day, CAST(m AS DATE) AS month
  FROM e, generate_series(CAST(date_trunc('month', contract_start) AS TIMESTAMP), CAST(date_trunc('month', last_day) AS TIMESTAMP), INTERVAL 1 MONTH) AS g(m)
), snaps AS (
  SELECT contract_id, contract_amount_usd, LEAST(CAST(last_day(month) AS DATE), last_day) AS snapshot_date FROM months
), spent AS (
  SELECT s.contract_id, s.snapshot_date, s.contract_amount_usd,
         CAST(COALESCE((SELECT SUM(p.contract_cost_usd) FROM priced_usage p
                   WHERE p.contract_id = s.contract_id AND p.usage_date <= s.snapshot_date), 0) AS DECIMAL(38,16)) AS spent_to_date_usd
  FROM snaps s
)
SELECT contract_id, snapshot_date, spent_to_date_usd,
       ROUND(CAST(100 * spent_to_date_usd AS DOUBLE) / NULLIF(contract_amount_usd, 0), 2) AS pct_consumed
FROM spent
