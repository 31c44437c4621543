-- The price list as it stood on one day.
SELECT sku_name, price_start_time, price_end_time, pricing."default" AS list_price_usd,
       pricing.effective_list."default" AS effective_price_usd
FROM list_prices
WHERE CAST(timezone('UTC', price_start_time) AS DATE) <= {{on_date}}
  AND (price_end_time IS NULL OR {{on_date}} < CAST(timezone('UTC', price_end_time) AS DATE))
