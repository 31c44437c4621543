-- End date and window length of every valid contract.
SELECT contract_id, account_id, contract_start, contract_end, CAST(365 * contract_years + 1 AS INTEGER) AS window_days
FROM valid_contracts
