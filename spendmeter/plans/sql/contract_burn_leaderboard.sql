-- The 50 contracts with the highest percent consumed.
, t AS (SELECT contract_id, SUM(contract_cost_usd) AS spent FROM priced_usage GROUP BY contract_id),
k AS (
  SELECT c.contract_id, c.account_id, t.spent AS spent_to_date_usd,
         ROUND(CAST(100 * t.spent AS DOUBLE) / NULLIF(c.contract_amount_usd, 0), 2) AS pct_consumed
  FROM valid_contracts c LEFT JOIN t USING (contract_id)
), r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY pct_consumed DESC, contract_id ASC) AS INTEGER) AS rank
  FROM k WHERE pct_consumed IS NOT NULL
)
SELECT rank, contract_id, account_id, pct_consumed, spent_to_date_usd FROM r WHERE rank <= 50
