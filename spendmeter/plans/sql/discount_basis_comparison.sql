-- Total spend with product-group discounts against SKU discounts.
, g AS (SELECT contract_id, SUM(contract_cost_usd) AS s FROM priced_usage GROUP BY contract_id),
k AS (
  SELECT m.contract_id,
         SUM(CAST(CAST(CAST(m.usage_quantity AS DECIMAL(19,6)) * m.list_price_usd AS DECIMAL(31,12))
             * (1 - COALESCE(d.discount_pct, CAST(0 AS DECIMAL(5,4)))) AS DECIMAL(38,16))) AS s
  FROM matched m LEFT JOIN sku_discount_rates d ON d.contract_id = m.contract_id AND d.sku_name = m.sku_name
  GROUP BY m.contract_id
)
SELECT c.contract_id, CAST(COALESCE(g.s, 0) AS DECIMAL(38,16)) AS group_basis_cost, CAST(COALESCE(k.s, 0) AS DECIMAL(38,16)) AS sku_basis_cost,
       CAST(COALESCE(k.s, 0) - COALESCE(g.s, 0) AS DECIMAL(38,16)) AS difference
FROM valid_contracts c LEFT JOIN g USING (contract_id) LEFT JOIN k USING (contract_id)
