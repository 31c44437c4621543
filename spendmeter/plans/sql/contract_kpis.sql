-- Headline figures per valid contract.
, totals AS (
  SELECT contract_id, SUM(contract_cost_usd) AS spent, SUM(list_cost_usd) AS list_cost,
         MAX(usage_date) AS latest, MIN(usage_date) AS earliest
  FROM priced_usage GROUP BY contract_id
)
SELECT c.contract_id, c.contract_amount_usd, c.contract_end, c.contract_start, c.expected_annual_dbu_usd,
       t.spent AS spent_to_date_usd, t.list_cost AS list_cost_to_date_usd,
       c.contract_amount_usd - CAST(t.spent AS DOUBLE) AS remaining_usd,
       ROUND(CAST(100 * t.spent AS DOUBLE) / NULLIF(c.contract_amount_usd, 0), 2) AS pct_consumed,
       CAST(ROUND(CAST(t.spent AS DOUBLE) / GREATEST(date_diff('day', t.earliest, t.latest) + 1, 1) * 30, 2) AS DECIMAL(38,2)) AS avg_monthly_burn_usd,
       t.latest AS latest_usage_date, t.earliest AS earliest_usage_date
FROM valid_contracts c LEFT JOIN totals t USING (contract_id)
