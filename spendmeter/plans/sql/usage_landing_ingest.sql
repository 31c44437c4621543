-- One row per record id (copies are identical).
SELECT * FROM usage_records QUALIFY ROW_NUMBER() OVER (PARTITION BY record_id) = 1
