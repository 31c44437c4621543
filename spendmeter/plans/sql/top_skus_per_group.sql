-- The five costliest SKUs per contract and product group.
, s AS (
  SELECT contract_id, product_group, sku_name, SUM(contract_cost_usd) AS contract_cost_usd FROM priced_usage GROUP BY ALL
), r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY contract_id, product_group ORDER BY contract_cost_usd DESC NULLS LAST,
         sku_name ASC NULLS LAST) AS INTEGER) AS rank FROM s
)
SELECT contract_id, product_group, rank, sku_name, contract_cost_usd FROM r WHERE rank <= 5
