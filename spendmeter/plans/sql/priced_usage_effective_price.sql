-- Pricing at the promotion-resolved effective price, without fallback.
SELECT contract_id, record_id, usage_date, billing_origin_product AS product_group, sku_name,
       usage_quantity AS dbus, effective_price_usd AS list_price_usd, applied_discount AS discount_pct,
       CAST(CAST(usage_quantity AS DECIMAL(19,6)) * effective_price_usd AS DECIMAL(31,12)) AS list_cost_usd,
       CAST(CAST(CAST(usage_quantity AS DECIMAL(19,6)) * effective_price_usd AS DECIMAL(31,12)) * (1 - applied_discount) AS DECIMAL(38,16)) AS contract_cost_usd
FROM priced_full
