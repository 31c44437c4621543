-- Discount keys listed more than once per contract.
SELECT 'discount_rates' AS source, contract_id, product_group AS match_key, COUNT(*) AS row_count,
       COUNT(DISTINCT discount_pct) AS distinct_rates, COUNT(DISTINCT discount_pct) > 1 AS conflicting
FROM discount_rates GROUP BY contract_id, product_group HAVING COUNT(*) >= 2
UNION ALL
SELECT 'sku_discount_rates', contract_id, sku_name, COUNT(*), COUNT(DISTINCT discount_pct), COUNT(DISTINCT discount_pct) > 1
FROM sku_discount_rates GROUP BY contract_id, sku_name HAVING COUNT(*) >= 2
