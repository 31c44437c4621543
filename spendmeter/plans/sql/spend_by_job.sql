-- Spend, quantity and distinct runs per scheduled job.
, pd AS (
  SELECT contract_id, record_id, usage_date, billing_origin_product AS product_group, sku_name,
         usage_quantity AS dbus, list_price_usd, applied_discount AS discount_pct, list_cost AS list_cost_usd,
         CAST(list_cost * (1 - applied_discount) AS DECIMAL(38,16)) AS contract_cost_usd,
         workspace_id, custom_tags, usage_metadata, identity_metadata, cloud, record_type, ingestion_date,
         usage_start_time
  FROM priced_full
)
SELECT contract_id, usage_metadata.job_id AS job_id, SUM(contract_cost_usd) AS contract_cost_usd, SUM(dbus) AS dbus,
       COUNT(DISTINCT usage_metadata.job_run_id) AS runs
FROM pd WHERE usage_metadata.job_id IS NOT NULL GROUP BY ALL
