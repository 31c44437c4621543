-- Jobs with at least 5% of their contract's job spend (computed exactly).
, pd AS (
  SELECT contract_id, record_id, usage_date, billing_origin_product AS product_group, sku_name,
         usage_quantity AS dbus, list_price_usd, applied_discount AS discount_pct, list_cost AS list_cost_usd,
         CAST(list_cost * (1 - applied_discount) AS DECIMAL(38,16)) AS contract_cost_usd,
         workspace_id, custom_tags, usage_metadata, identity_metadata, cloud, record_type, ingestion_date,
         usage_start_time
  FROM priced_full
)
, j AS (
  SELECT contract_id, usage_metadata.job_id AS job_id, SUM(contract_cost_usd) AS s FROM pd
  WHERE usage_metadata.job_id IS NOT NULL GROUP BY ALL
), t AS (SELECT contract_id, SUM(s) AS total FROM j GROUP BY contract_id)
SELECT j.contract_id, j.job_id, CAST(j.s AS DOUBLE) AS contract_cost_usd FROM j JOIN t USING (contract_id)
WHERE t.total > 0 AND j.s >= 0.05 * t.total
