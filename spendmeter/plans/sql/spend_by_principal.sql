-- Spend per principal, trimmed and lower-cased.
, pd AS (
  SELECT contract_id, record_id, usage_date, billing_origin_product AS product_group, sku_name,
         usage_quantity AS dbus, list_price_usd, applied_discount AS discount_pct, list_cost AS list_cost_usd,
         CAST(list_cost * (1 - applied_discount) AS DECIMAL(38,16)) AS contract_cost_usd,
         workspace_id, custom_tags, usage_metadata, identity_metadata, cloud, record_type, ingestion_date,
         usage_start_time
  FROM priced_full
)
SELECT contract_id, lower(regexp_replace(identity_metadata.run_as, '^\s+|\s+$', '', 'g')) AS run_as, SUM(contract_cost_usd) AS contract_cost_usd,
       SUM(dbus) AS dbus, COUNT(*) AS priced_rows
FROM pd GROUP BY ALL
