-- Pairs of one SKU's price versions whose covered dates intersect.
, v AS (
  SELECT sku_name, price_start_time, price_end_time,
         CAST(timezone('UTC', price_start_time) AS DATE) AS s, CAST(timezone('UTC', price_end_time) AS DATE) AS e,
         ROW_NUMBER() OVER (PARTITION BY sku_name ORDER BY price_start_time, price_end_time NULLS LAST) AS pos
  FROM list_prices
), pairs AS (
  SELECT a.sku_name, a.price_start_time AS a_start, a.price_end_time AS a_end, b.price_start_time AS b_start,
         b.price_end_time AS b_end, GREATEST(a.s, b.s) AS lo,
         CASE WHEN a.e IS NULL THEN b.e WHEN b.e IS NULL THEN a.e ELSE LEAST(a.e, b.e) END AS hi
  FROM v a JOIN v b ON a.sku_name = b.sku_name AND a.pos < b.pos
)
SELECT sku_name, a_start, a_end, b_start, b_end, CAST(date_diff('day', lo, hi) AS INTEGER) AS overlap_days
FROM pairs WHERE hi IS NULL OR lo < hi
