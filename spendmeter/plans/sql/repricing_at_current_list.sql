-- Each contract's SKU usage repriced at the single list price in force on one day.
, cur AS (
  SELECT price_sku AS sku_name, MAX(list_price_usd) AS current_price FROM price_versions
  WHERE price_start_date <= {{on_date}} AND (price_end_date IS NULL OR {{on_date}} < price_end_date)
  GROUP BY price_sku HAVING COUNT(*) = 1
), s AS (
  SELECT p.contract_id, p.sku_name, SUM(p.contract_cost_usd) AS actual_cost,
         SUM(CAST(CAST(CAST(p.dbus AS DECIMAL(19,6)) * c.current_price AS DECIMAL(31,12)) * (1 - p.discount_pct) AS DECIMAL(38,16))) AS repriced_cost
  FROM priced_usage p JOIN cur c USING (sku_name) GROUP BY ALL
)
SELECT contract_id, sku_name, actual_cost, repriced_cost, CAST(repriced_cost - actual_cost AS DECIMAL(38,16)) AS delta FROM s
