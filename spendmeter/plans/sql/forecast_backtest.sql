-- For every past month end, a regression over all days before it and the run rate, against the next 30 days.
, cal AS (
  SELECT contract_id, contract_start, contract_end, contract_amount_usd, CAST(d AS DATE) AS usage_date,
         date_diff('day', contract_start, CAST(d AS DATE)) AS day_index
  FROM valid_contracts,
       generate_series(CAST(contract_start AS TIMESTAMP), CAST(LEAST(contract_end, {{as_of}}) AS TIMESTAMP), INTERVAL 1 DAY) AS s(d)
  WHERE contract_start <= {{as_of}}
), daily AS (
  SELECT contract_id, usage_date, SUM(contract_cost_usd) AS day_sum FROM priced_usage GROUP BY ALL
), filled AS (
  SELECT cal.*, COALESCE(daily.day_sum, 0) AS spend FROM cal LEFT JOIN daily USING (contract_id, usage_date)
), cutoffs AS (
  SELECT contract_id, usage_date AS cutoff_date, day_index AS last_index FROM filled
  WHERE usage_date = last_day(usage_date) AND usage_date + 30 <= LEAST(contract_end, {{as_of}})
), fits AS (
  SELECT contract_id, cutoff_date, last_index,
         COALESCE(regr_slope(CAST(spend AS DOUBLE), day_index), 0) AS slope,
         avg(CAST(spend AS DOUBLE)) - COALESCE(regr_slope(CAST(spend AS DOUBLE), day_index), 0) * avg(day_index) AS intercept,
         CAST(sum(spend) AS DOUBLE) / count(*) * 30 AS run_rate_usd
  FROM cutoffs JOIN filled USING (contract_id) WHERE usage_date <= cutoff_date GROUP BY ALL
), trends AS (
  SELECT contract_id, cutoff_date, run_rate_usd, sum(greatest(intercept + slope * (last_index + i), 0)) AS trend_usd
  FROM fits, range(1, 31) AS r(i) GROUP BY ALL
)
SELECT contract_id, cutoff_date, sum(spend) AS actual_usd, trend_usd, run_rate_usd
FROM trends JOIN filled USING (contract_id) WHERE usage_date > cutoff_date AND usage_date <= cutoff_date + 30
GROUP BY ALL
