-- Every list price change per SKU.
, d AS (SELECT DISTINCT * FROM list_prices),
o AS (
  SELECT sku_name, price_start_time AS changed_at,
         LAG(pricing."default") OVER w AS old_price, pricing."default" AS new_price, ROW_NUMBER() OVER w AS pos
  FROM d WINDOW w AS (PARTITION BY sku_name ORDER BY price_start_time, price_end_time NULLS LAST, pricing."default" NULLS LAST)
)
SELECT sku_name, changed_at, old_price, new_price,
       ROUND(CAST(100 * (new_price - old_price) AS DOUBLE) / NULLIF(CAST(old_price AS DOUBLE), 0), 2) AS change_pct
FROM o WHERE pos > 1
