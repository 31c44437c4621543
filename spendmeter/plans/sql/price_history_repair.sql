-- The price that counts on every single day, put together to runs of equal prices. The last day stands for all later ones.
, versions AS (
  SELECT sku_name, price_start_time, CAST(timezone('UTC', price_start_time) AS DATE) AS first_day,
         CAST(timezone('UTC', price_end_time) AS DATE) AS end_day,
         pricing."default" AS list_price_usd, pricing.effective_list."default" AS effective_price_usd
  FROM list_prices
), horizon AS (SELECT max(greatest(first_day, COALESCE(end_day, first_day))) AS last FROM versions),
days AS (
  SELECT versions.*, CAST(d AS DATE) AS day
  FROM versions, horizon,
       generate_series(CAST(first_day AS TIMESTAMP), CAST(COALESCE(end_day - 1, last) AS TIMESTAMP), INTERVAL 1 DAY) AS s(d)
), chosen AS (
  SELECT sku_name, day, list_price_usd, effective_price_usd FROM days
  QUALIFY row_number() OVER (PARTITION BY sku_name, day
    ORDER BY price_start_time DESC, list_price_usd NULLS LAST, effective_price_usd NULLS LAST) = 1
), runs AS (
  SELECT *, date_diff('day', DATE '2000-01-01', day)
            - row_number() OVER (PARTITION BY sku_name, list_price_usd, effective_price_usd ORDER BY day) AS run
  FROM chosen
)
SELECT sku_name, min(day) AS valid_from, CASE WHEN max(day) < any_value(last) THEN max(day) + 1 END AS valid_to,
       list_price_usd, effective_price_usd
FROM runs, horizon
GROUP BY sku_name, list_price_usd, effective_price_usd, run
