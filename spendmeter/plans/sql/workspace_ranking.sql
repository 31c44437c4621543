-- Workspaces ranked by spend within each contract, ties sharing a rank.
, pd AS (
  SELECT contract_id, record_id, usage_date, billing_origin_product AS product_group, sku_name,
         usage_quantity AS dbus, list_price_usd, applied_discount AS discount_pct, list_cost AS list_cost_usd,
         CAST(list_cost * (1 - applied_discount) AS DECIMAL(38,16)) AS contract_cost_usd,
         workspace_id, custom_tags, usage_metadata, identity_metadata, cloud, record_type, ingestion_date,
         usage_start_time
  FROM priced_full
)
, w AS (
  SELECT contract_id, workspace_id, SUM(contract_cost_usd) AS contract_cost_usd FROM pd GROUP BY ALL
)
SELECT contract_id, workspace_id, contract_cost_usd,
       CAST(DENSE_RANK() OVER (PARTITION BY contract_id ORDER BY contract_cost_usd DESC NULLS LAST) AS INTEGER) AS rank
FROM w
