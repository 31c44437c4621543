-- Monthly list cost, contract cost and savings.
, m AS (
  SELECT contract_id, CAST(date_trunc('month', usage_date) AS DATE) AS month, SUM(list_cost_usd) AS list_cost_usd,
         SUM(contract_cost_usd) AS contract_cost_usd
  FROM priced_usage GROUP BY ALL
)
SELECT contract_id, month, list_cost_usd, contract_cost_usd,
       CAST(CAST(list_cost_usd AS DECIMAL(38,16)) - contract_cost_usd AS DECIMAL(38,16)) AS savings_usd FROM m
