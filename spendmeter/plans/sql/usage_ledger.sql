-- Priced rows with each contract's terms appended.
SELECT p.*, c.contract_amount_usd, c.contract_years, c.expected_annual_dbu_usd, c.contract_start, c.contract_end
FROM priced_usage p JOIN valid_contracts c USING (contract_id)
