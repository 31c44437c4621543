-- Daily actual, planned and budget series in long form.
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
SELECT contract_id, usage_date, 'Actual contract spend' AS series, CAST(cumulative_spend AS DOUBLE) AS value_usd FROM pace
UNION ALL SELECT contract_id, usage_date, 'Expected linear burn', expected_spend FROM pace
UNION ALL SELECT contract_id, usage_date, 'Contract budget', contract_amount_usd FROM pace
