-- Every usage row with each price version in force on its usage date.
SELECT u.record_id, u.usage_date, u.sku_name, l.price_start_time, l.price_end_time,
       l.pricing."default" AS list_price_usd, l.pricing.effective_list."default" AS effective_price_usd
FROM usage_records u JOIN list_prices l
  ON u.sku_name = l.sku_name AND CAST(timezone('UTC', l.price_start_time) AS DATE) <= u.usage_date
 AND (l.price_end_time IS NULL OR u.usage_date < CAST(timezone('UTC', l.price_end_time) AS DATE))
