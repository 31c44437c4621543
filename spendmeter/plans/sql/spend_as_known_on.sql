-- Spend known by a landing date against the spend known now.
, pd AS (
  SELECT contract_id, record_id, usage_date, billing_origin_product AS product_group, sku_name,
         usage_quantity AS dbus, list_price_usd, applied_discount AS discount_pct, list_cost AS list_cost_usd,
         CAST(list_cost * (1 - applied_discount) AS DECIMAL(38,16)) AS contract_cost_usd,
         workspace_id, custom_tags, usage_metadata, identity_metadata, cloud, record_type, ingestion_date,
         usage_start_time
  FROM priced_full
)
, s AS (
  SELECT contract_id, SUM(CASE WHEN ingestion_date <= {{known_on}} THEN contract_cost_usd END) AS k,
         SUM(contract_cost_usd) AS t
  FROM pd GROUP BY contract_id
)
SELECT c.contract_id, CAST(COALESCE(s.k, 0) AS DECIMAL(38,16)) AS spent_known, CAST(COALESCE(s.t, 0) AS DECIMAL(38,16)) AS spent_total,
       CAST(COALESCE(s.t, 0) - COALESCE(s.k, 0) AS DECIMAL(38,16)) AS late_spend
FROM valid_contracts c LEFT JOIN s USING (contract_id)
