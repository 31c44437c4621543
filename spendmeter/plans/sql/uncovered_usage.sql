-- Usage in unit DBU that no valid contract covers, per account and month.
, u AS (
  SELECT * FROM usage_records x WHERE usage_unit = 'DBU' AND NOT EXISTS (
    SELECT 1 FROM valid_contracts c WHERE c.account_id = x.account_id AND x.usage_date BETWEEN c.contract_start AND c.contract_end)
)
SELECT account_id, CAST(date_trunc('month', usage_date) AS DATE) AS month, COUNT(*) AS usage_rows, SUM(usage_quantity) AS dbus,
       EXISTS (SELECT 1 FROM valid_contracts c WHERE c.account_id = u.account_id) AS has_contract
FROM u GROUP BY account_id, month
