-- Spend per cluster, warehouse or serving endpoint.
, pd AS (
  SELECT contract_id, record_id, usage_date, billing_origin_product AS product_group, sku_name,
         usage_quantity AS dbus, list_price_usd, applied_discount AS discount_pct, list_cost AS list_cost_usd,
         CAST(list_cost * (1 - applied_discount) AS DECIMAL(38,16)) AS contract_cost_usd,
         workspace_id, custom_tags, usage_metadata, identity_metadata, cloud, record_type, ingestion_date,
         usage_start_time
  FROM priced_full
)
, r AS (
  SELECT contract_id, 'cluster' AS resource_type, usage_metadata.cluster_id AS resource_id, contract_cost_usd, dbus FROM pd
  UNION ALL SELECT contract_id, 'warehouse', usage_metadata.warehouse_id, contract_cost_usd, dbus FROM pd
  UNION ALL SELECT contract_id, 'endpoint', usage_metadata.endpoint_name, contract_cost_usd, dbus FROM pd
)
SELECT contract_id, resource_type, resource_id, SUM(contract_cost_usd) AS contract_cost_usd, SUM(dbus) AS dbus
FROM r WHERE resource_id IS NOT NULL GROUP BY ALL
