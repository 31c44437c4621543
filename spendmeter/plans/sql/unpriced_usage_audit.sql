-- In-window usage with no price version in force.
SELECT w.contract_id, w.record_id, w.usage_date, w.sku_name, w.usage_quantity,
       CASE WHEN EXISTS (SELECT 1 FROM list_prices l WHERE l.sku_name = w.sku_name) THEN 'no_version_in_force'
            ELSE 'sku_not_listed' END AS reason
FROM in_window w
WHERE NOT EXISTS (SELECT 1 FROM price_versions p WHERE p.price_sku = w.sku_name AND p.price_start_date <= w.usage_date
                  AND (p.price_end_date IS NULL OR w.usage_date < p.price_end_date))
