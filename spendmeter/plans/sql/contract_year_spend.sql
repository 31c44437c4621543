-- Spend per 365-day contract year against the expected annual burn.
, years AS (
  SELECT contract_id, contract_start, contract_years, expected_annual_dbu_usd, y AS contract_year
  FROM valid_contracts, range(1, contract_years + 1) AS r(y)
), per_year AS (
  SELECT p.contract_id,
         LEAST(CAST(floor(date_diff('day', c.contract_start, p.usage_date) / 365) AS BIGINT) + 1, c.contract_years) AS contract_year,
         SUM(p.contract_cost_usd) AS s
  FROM priced_usage p JOIN valid_contracts c USING (contract_id) GROUP BY ALL
)
SELECT y.contract_id, CAST(y.contract_year AS INTEGER) AS contract_year, CAST(COALESCE(p.s, 0) AS DECIMAL(38,16)) AS spend,
       y.expected_annual_dbu_usd, CAST(COALESCE(p.s, 0) AS DOUBLE) - y.expected_annual_dbu_usd AS variance_usd
FROM years y LEFT JOIN per_year p ON p.contract_id = y.contract_id AND p.contract_year = y.contract_year
