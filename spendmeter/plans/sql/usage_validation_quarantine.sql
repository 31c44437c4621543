-- Usage rows breaking a validation rule, with every reason.
, r AS (
  SELECT record_id, list_sort(list_distinct(list_filter([
    CASE WHEN usage_quantity IS NULL THEN 'null_quantity' END,
    CASE WHEN usage_end_time < usage_start_time THEN 'end_before_start' END,
    CASE WHEN usage_date IS NULL OR usage_date <> CAST(timezone('UTC', usage_start_time) AS DATE) THEN 'date_mismatch' END,
    CASE WHEN usage_unit IS NULL OR usage_unit NOT IN ('DBU', 'GB', 'HOUR') THEN 'unknown_unit' END,
    CASE WHEN billing_origin_product IS NULL THEN 'null_product' END,
    CASE WHEN regexp_matches(sku_name, '^\s|\s$') OR regexp_matches(sku_name, '\p{Ll}') THEN 'unclean_sku' END
  ], lambda x: x IS NOT NULL))) AS reasons
  FROM usage_records
)
SELECT record_id, reasons FROM r WHERE len(reasons) > 0
