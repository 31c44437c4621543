-- Spend per custom tag key and value; untagged rows under (NULL, NULL).
, pd AS (
  SELECT contract_id, record_id, usage_date, billing_origin_product AS product_group, sku_name,
         usage_quantity AS dbus, list_price_usd, applied_discount AS discount_pct, list_cost AS list_cost_usd,
         CAST(list_cost * (1 - applied_discount) AS DECIMAL(38,16)) AS contract_cost_usd,
         workspace_id, custom_tags, usage_metadata, identity_metadata, cloud, record_type, ingestion_date,
         usage_start_time
  FROM priced_full
)
, rows_n AS (
  SELECT row_number() OVER () AS rid, contract_id, contract_cost_usd, custom_tags FROM pd
), tags AS (
  SELECT rid, contract_id, contract_cost_usd, unnest(custom_tags) AS tag FROM rows_n
), parsed AS (
  SELECT DISTINCT rid, contract_id, contract_cost_usd,
         lower(regexp_replace(split_part(tag, '=', 1), '^\s+|\s+$', '', 'g')) AS tag_key,
         CASE WHEN tag IS NULL THEN NULL WHEN strpos(tag, '=') > 0 THEN regexp_replace(substr(tag, strpos(tag, '=') + 1), '^\s+|\s+$', '', 'g') ELSE '' END AS tag_value
  FROM tags
), all_rows AS (
  SELECT contract_id, contract_cost_usd, tag_key, tag_value FROM parsed
  UNION ALL
  SELECT contract_id, contract_cost_usd, NULL, NULL FROM rows_n WHERE custom_tags IS NULL OR len(custom_tags) = 0
)
SELECT contract_id, tag_key, tag_value, SUM(contract_cost_usd) AS contract_cost_usd, COUNT(*) AS priced_rows
FROM all_rows GROUP BY ALL
