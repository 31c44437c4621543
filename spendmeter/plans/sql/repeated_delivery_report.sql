-- Record ids delivered more than once and whether their copies agree.
, g AS (
  SELECT record_id, COUNT(*) AS copies, COUNT(DISTINCT u) AS variants, COUNT(usage_quantity) AS qn,
         MIN(usage_quantity) AS qmin, MAX(usage_quantity) AS qmax, SUM(usage_quantity) AS qsum
  FROM usage_records u GROUP BY record_id HAVING COUNT(*) > 1
)
SELECT record_id, copies, variants = 1 AS identical,
       CASE WHEN qn = copies AND qmin = qmax THEN CAST(qsum - qmin AS DECIMAL(28,6)) END AS extra_quantity
FROM g
