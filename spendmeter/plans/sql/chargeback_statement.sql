-- Monthly spend per cost centre; a workspace's untagged spend is shared among the cost centres with spend above 0 there.
, named AS (
  SELECT contract_id, date_trunc('month', usage_date) AS month, workspace_id,
         CAST(list_cost * (1 - applied_discount) AS DECIMAL(38,16)) AS cost,
         list_filter(
           list_transform(
             list_filter(custom_tags, lambda t: lower(regexp_replace(split_part(t, '=', 1), '^\s+|\s+$', '', 'g')) = 'cost_center' AND strpos(t, '=') > 0),
             lambda t: regexp_replace(substr(t, strpos(t, '=') + 1), '^\s+|\s+$', '', 'g')),
           lambda v: v <> '')[1] AS cost_center
  FROM priced_full
  WHERE list_cost IS NOT NULL
), direct AS (
  SELECT contract_id, month, workspace_id, cost_center, SUM(cost) AS cost
  FROM named WHERE cost_center IS NOT NULL GROUP BY ALL
), untagged AS (
  SELECT contract_id, month, workspace_id, SUM(cost) AS cost FROM named WHERE cost_center IS NULL GROUP BY ALL
), bearing AS (
  SELECT contract_id, month, workspace_id, SUM(cost) AS cost FROM direct WHERE cost > 0 GROUP BY ALL
), charges AS (
  SELECT contract_id, month, cost_center, cost AS direct, 0.0::DOUBLE AS shared FROM direct
  UNION ALL
  SELECT contract_id, month, d.cost_center, 0, u.cost::DOUBLE * d.cost::DOUBLE / b.cost::DOUBLE
  FROM untagged u JOIN bearing b USING (contract_id, month, workspace_id) JOIN direct d USING (contract_id, month, workspace_id)
  WHERE d.cost > 0
  UNION ALL
  SELECT contract_id, month, NULL, 0, u.cost::DOUBLE
  FROM untagged u ANTI JOIN bearing b USING (contract_id, month, workspace_id)
)
SELECT contract_id, CAST(month AS DATE) AS month, cost_center, CAST(SUM(direct) AS DECIMAL(38,16)) AS direct_usd,
       SUM(shared) AS shared_usd, SUM(direct)::DOUBLE + SUM(shared) AS total_usd
FROM charges GROUP BY ALL
