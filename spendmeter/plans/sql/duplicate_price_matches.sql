-- SKU-days of usage with two or more price versions in force.
, d AS (SELECT sku_name, usage_date, COUNT(*) AS usage_rows FROM usage_records GROUP BY ALL),
v AS (
  SELECT d.sku_name, d.usage_date, d.usage_rows, COUNT(*) AS versions
  FROM d JOIN price_versions p ON p.price_sku = d.sku_name AND p.price_start_date <= d.usage_date
   AND (p.price_end_date IS NULL OR d.usage_date < p.price_end_date)
  GROUP BY ALL
)
SELECT sku_name, usage_date, versions, usage_rows FROM v WHERE versions >= 2
