-- Pairs of one account's valid contracts whose windows overlap.
SELECT a.account_id, a.contract_id AS first_contract_id, b.contract_id AS second_contract_id,
       CAST(date_diff('day', GREATEST(a.contract_start, b.contract_start), LEAST(a.contract_end, b.contract_end)) + 1 AS INTEGER) AS overlap_days
FROM valid_contracts a JOIN valid_contracts b
  ON a.account_id = b.account_id AND a.contract_id <> b.contract_id
 AND a.contract_start <= b.contract_end AND b.contract_start <= a.contract_end
WHERE a.contract_start < b.contract_start OR (a.contract_start = b.contract_start AND a.contract_id < b.contract_id)
