-- Usage rows in unit DBU inside a valid contract window.
SELECT contract_id, record_id, usage_date, sku_name, billing_origin_product, usage_quantity FROM in_window
