-- Projected exhaustion date at the average daily spend so far.
, e AS (
  SELECT *, LEAST(contract_end, {{as_of}}) AS last_day FROM valid_contracts WHERE contract_start <= {{as_of}}
), s AS (
  SELECT e.contract_id, e.contract_start, e.contract_end, e.contract_amount_usd, e.last_day,
         CAST(COALESCE((SELECT SUM(p.contract_cost_usd) FROM priced_usage p
                        WHERE p.contract_id = e.contract_id AND p.usage_date <= e.last_day), 0) AS DECIMAL(38,16)) AS spent
  FROM e
), r AS (
  SELECT *, CAST(spent AS DOUBLE) / (date_diff('day', contract_start, last_day) + 1) AS daily_rate,
         contract_amount_usd - CAST(spent AS DOUBLE) AS remaining
  FROM s
), x AS (
  SELECT contract_id, contract_end, spent, daily_rate,
         CASE WHEN remaining <= 0 THEN last_day
              WHEN daily_rate > 0 AND ceil(remaining / daily_rate) <= date_diff('day', last_day, DATE '9999-12-31')
              THEN CAST(last_day + CAST(ceil(remaining / daily_rate) AS INTEGER) AS DATE) END AS exhaustion_date
  FROM r
)
SELECT contract_id, spent, daily_rate, exhaustion_date, COALESCE(exhaustion_date < contract_end, false) AS before_end FROM x
