-- Days whose spend exceeds three times the median of the 28 days before.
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
, w AS (
  SELECT contract_id, usage_date, day_index, daily_spend,
         list_sort(list(daily_spend) OVER (PARTITION BY contract_id ORDER BY usage_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)) AS prev
  FROM filled
), m AS (
  SELECT contract_id, usage_date, day_index, daily_spend,
         CAST((CAST(prev[14] AS DECIMAL(38,16)) + CAST(prev[15] AS DECIMAL(38,16))) / 2 AS DECIMAL(38,16)) AS baseline_median
  FROM w WHERE day_index >= 28
)
SELECT contract_id, usage_date, CAST(daily_spend AS DECIMAL(38,16)) AS daily_spend, baseline_median FROM m
WHERE baseline_median > 0 AND daily_spend > 3 * baseline_median
