-- Validity, reason and end date of every contract.
SELECT contract_id,
       COALESCE(contract_years >= 1 AND contract_amount_usd >= 0 AND NOT isnan(contract_amount_usd), false) AS is_valid,
       CASE WHEN COALESCE(contract_years >= 1 AND contract_amount_usd >= 0 AND NOT isnan(contract_amount_usd), false) THEN NULL
            WHEN contract_years < 1 THEN 'years_below_one' ELSE 'negative_amount' END AS reason,
       CASE WHEN COALESCE(contract_years >= 1 AND contract_amount_usd >= 0 AND NOT isnan(contract_amount_usd), false)
            THEN CAST(contract_start + INTERVAL (365 * contract_years) DAY AS DATE) END AS contract_end
FROM contracts
