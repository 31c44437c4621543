-- Pricing with the discount looked up by contract and SKU.
SELECT m.contract_id, m.record_id, m.usage_date, m.billing_origin_product AS product_group, m.sku_name,
       m.usage_quantity AS dbus, m.list_price_usd, COALESCE(s.discount_pct, CAST(0 AS DECIMAL(5,4))) AS discount_pct,
       CAST(CAST(m.usage_quantity AS DECIMAL(19,6)) * m.list_price_usd AS DECIMAL(31,12)) AS list_cost_usd,
       CAST(CAST(CAST(m.usage_quantity AS DECIMAL(19,6)) * m.list_price_usd AS DECIMAL(31,12))
            * (1 - COALESCE(s.discount_pct, CAST(0 AS DECIMAL(5,4)))) AS DECIMAL(38,16)) AS contract_cost_usd
FROM matched m
LEFT JOIN sku_discount_rates s ON s.contract_id = m.contract_id AND s.sku_name = m.sku_name
