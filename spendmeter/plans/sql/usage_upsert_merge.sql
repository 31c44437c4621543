-- One row per record id after every batch is merged (copies are identical).
SELECT * FROM usage_records QUALIFY ROW_NUMBER() OVER (PARTITION BY record_id) = 1
