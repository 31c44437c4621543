-- Price rows that are malformed, empty, unpriced or repeated.
, d AS (SELECT *, COUNT(*) AS occurrences FROM list_prices GROUP BY ALL),
p AS (
  SELECT sku_name, price_start_time, price_end_time, 'ends_before_start' AS problem, occurrences FROM d
  WHERE CAST(timezone('UTC', price_end_time) AS DATE) < CAST(timezone('UTC', price_start_time) AS DATE)
  UNION ALL SELECT sku_name, price_start_time, price_end_time, 'empty_range', occurrences FROM d
  WHERE CAST(timezone('UTC', price_end_time) AS DATE) = CAST(timezone('UTC', price_start_time) AS DATE)
  UNION ALL SELECT sku_name, price_start_time, price_end_time, 'null_price', occurrences FROM d WHERE pricing."default" IS NULL
  UNION ALL SELECT sku_name, price_start_time, price_end_time, 'repeated_row', occurrences FROM d WHERE occurrences > 1
)
SELECT * FROM p
