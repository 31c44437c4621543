-- Usage SKU names that miss the price list only by case or white space.
, names AS (SELECT sku_name, COUNT(*) AS usage_rows FROM usage_records GROUP BY sku_name),
listed AS (SELECT DISTINCT sku_name AS listed_sku FROM list_prices)
SELECT n.sku_name, MIN(l.listed_sku) AS listed_sku, n.usage_rows
FROM names n JOIN listed l ON upper(regexp_replace(n.sku_name, '^\s+|\s+$', '', 'g')) = upper(regexp_replace(l.listed_sku, '^\s+|\s+$', '', 'g'))
WHERE NOT EXISTS (SELECT 1 FROM listed x WHERE x.listed_sku = n.sku_name)
GROUP BY n.sku_name, n.usage_rows
