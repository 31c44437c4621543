-- Spend so far and a regression over it as one curve up to the contract's end.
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
), fits AS (
  SELECT contract_id, contract_start, contract_end, contract_amount_usd, max(day_index) AS last_index, CAST(sum(spend) AS DOUBLE) AS spent,
         COALESCE(regr_slope(CAST(spend AS DOUBLE), day_index), 0) AS slope,
         avg(CAST(spend AS DOUBLE)) - COALESCE(regr_slope(CAST(spend AS DOUBLE), day_index), 0) * avg(day_index) AS intercept
  FROM filled GROUP BY ALL
), points AS (
  SELECT contract_id, contract_amount_usd, day_index AS i, usage_date, CAST(spend AS DOUBLE) AS more FROM filled
  UNION ALL
  SELECT contract_id, contract_amount_usd, i, contract_start + CAST(i AS INTEGER), greatest(intercept + slope * i, 0)
  FROM fits, LATERAL (SELECT unnest(range(last_index + 1, date_diff('day', contract_start, contract_end) + 1)) AS i)
), curve AS (
  SELECT *, sum(more) OVER (PARTITION BY contract_id ORDER BY i) AS usd FROM points
)
SELECT contract_id, min(usage_date) FILTER (usd > contract_amount_usd) AS exhaustion_date, arg_max(usd, i) AS projected_total_usd,
       greatest(round(max(usd) - contract_amount_usd, 2), 0) AS top_up_usd
FROM curve GROUP BY contract_id, contract_amount_usd
