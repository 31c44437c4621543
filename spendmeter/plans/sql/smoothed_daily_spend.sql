-- recursive
-- Exponentially smoothed daily spend (alpha 0.2) as a recursive walk over each contract's calendar.
, cal AS (
  SELECT contract_id, contract_start, contract_end, contract_years, contract_amount_usd,
         CAST(d AS DATE) AS usage_date, date_diff('day', contract_start, CAST(d AS DATE)) AS day_index
  FROM valid_contracts,
       generate_series(CAST(contract_start AS TIMESTAMP), CAST(LEAST(contract_end, {{as_of}}) AS TIMESTAMP), INTERVAL 1 DAY) AS s(d)
  WHERE contract_start <= {{as_of}}
), daily AS (
  SELECT contract_id, usage_date, SUM(contract_cost_usd) AS day_sum
  FROM priced_usage WHERE usage_date <= {{as_of}} GROUP BY ALL
), filled AS (
  SELECT cal.*, COALESCE(daily.day_sum, 0) AS daily_spend
  FROM cal LEFT JOIN daily USING (contract_id, usage_date)
), pace AS (
  SELECT *, CAST(SUM(daily_spend) OVER (PARTITION BY contract_id ORDER BY usage_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,16)) AS cumulative_spend,
         contract_amount_usd * day_index / (contract_years * 365.0) AS expected_spend
  FROM filled
)
, x AS (SELECT contract_id, day_index, usage_date, CAST(daily_spend AS DOUBLE) AS v FROM filled),
rec AS (
  SELECT contract_id, day_index, usage_date, v, v AS s FROM x WHERE day_index = 0
  UNION ALL
  SELECT x.contract_id, x.day_index, x.usage_date, x.v, 0.2 * x.v + 0.8 * rec.s
  FROM rec JOIN x ON x.contract_id = rec.contract_id AND x.day_index = rec.day_index + 1
)
SELECT contract_id, usage_date, v AS daily_spend, s AS smoothed FROM rec
