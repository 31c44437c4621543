-- In-window usage per unit, any unit.
SELECT c.contract_id, u.usage_unit, COUNT(*) AS usage_rows, SUM(u.usage_quantity) AS quantity,
       COALESCE(u.usage_unit = 'DBU', false) AS priced
FROM usage_records u JOIN valid_contracts c
  ON u.account_id = c.account_id AND u.usage_date BETWEEN c.contract_start AND c.contract_end
GROUP BY ALL
