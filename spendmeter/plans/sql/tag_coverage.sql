-- Share of each contract's spend carrying the tag key cost_center.
, pd AS (
  SELECT contract_id, record_id, usage_date, billing_origin_product AS product_group, sku_name,
         usage_quantity AS dbus, list_price_usd, applied_discount AS discount_pct, list_cost AS list_cost_usd,
         CAST(list_cost * (1 - applied_discount) AS DECIMAL(38,16)) AS contract_cost_usd,
         workspace_id, custom_tags, usage_metadata, identity_metadata, cloud, record_type, ingestion_date,
         usage_start_time
  FROM priced_full
)
, flagged AS (
  SELECT contract_id, contract_cost_usd,
         COALESCE(list_bool_or(list_transform(custom_tags, lambda t: lower(regexp_replace(split_part(t, '=', 1), '^\s+|\s+$', '', 'g')) = 'cost_center')), false) AS tagged
  FROM pd
), sums AS (
  SELECT contract_id, SUM(contract_cost_usd) AS total, SUM(CASE WHEN tagged THEN contract_cost_usd END) AS tagged_sum
  FROM flagged GROUP BY contract_id
)
SELECT c.contract_id, CAST(COALESCE(s.total, 0) AS DECIMAL(38,16)) AS total_cost,
       CAST(COALESCE(s.tagged_sum, 0) AS DECIMAL(38,16)) AS tagged_cost,
       ROUND(CAST(100 * COALESCE(s.tagged_sum, 0) AS DOUBLE) / NULLIF(CAST(COALESCE(s.total, 0) AS DOUBLE), 0), 2) AS coverage_pct
FROM valid_contracts c LEFT JOIN sums s USING (contract_id)
