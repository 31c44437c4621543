-- Contracts over budget, ahead of plan, or on or behind plan on their last elapsed day.
, e AS (
  SELECT *, LEAST(contract_end, {{as_of}}) AS last_day FROM valid_contracts WHERE contract_start <= {{as_of}}
), s AS (
  SELECT e.*, CAST(COALESCE((SELECT SUM(p.contract_cost_usd) FROM priced_usage p
                        WHERE p.contract_id = e.contract_id AND p.usage_date <= e.last_day), 0) AS DECIMAL(38,16)) AS spent
  FROM e
), st AS (
  SELECT *, CASE WHEN CAST(spent AS DOUBLE) > contract_amount_usd THEN 'over_budget'
                 WHEN CAST(spent AS DOUBLE) > contract_amount_usd * date_diff('day', contract_start, last_day) / (contract_years * 365.0) THEN 'ahead'
                 ELSE 'on_or_behind' END AS status
  FROM s
)
SELECT status, COUNT(*) AS contracts, SUM(contract_amount_usd) AS committed_usd, CAST(SUM(spent) AS DECIMAL(38,16)) AS spent_usd
FROM st GROUP BY status
