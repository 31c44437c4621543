-- Cost at published list price against cost at the promotion-resolved price.
, s AS (
  SELECT contract_id, sku_name, SUM(CAST(list_cost * (1 - applied_discount) AS DECIMAL(38,16))) AS l,
         SUM(CAST(CAST(CAST(usage_quantity AS DECIMAL(19,6)) * effective_price_usd AS DECIMAL(31,12)) * (1 - applied_discount) AS DECIMAL(38,16))) AS e
  FROM priced_full GROUP BY ALL
)
SELECT contract_id, sku_name, l AS list_basis_cost, e AS effective_basis_cost, CAST(l - e AS DECIMAL(38,16)) AS spread FROM s
