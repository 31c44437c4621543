-- Which deliveries have every usage column in its type, and how many records each adds.
WITH delivered AS (
  SELECT 1 AS nth, record_id FROM usage_delivery_1 UNION ALL SELECT 2, record_id FROM usage_delivery_2
  UNION ALL SELECT 3, record_id FROM usage_delivery_3 UNION ALL SELECT 4, record_id FROM usage_delivery_4
), found AS (
  SELECT table_name, column_name, data_type FROM duckdb_columns()
), faults AS (
  SELECT nth, list(u.column_name ORDER BY u.column_name) FILTER (d.column_name IS NULL) AS missing,
         list(u.column_name ORDER BY u.column_name) FILTER (d.data_type <> u.data_type) AS mistyped
  FROM range(1, 5) AS n(nth) CROSS JOIN found u
  LEFT JOIN found d ON d.table_name = 'usage_delivery_' || nth AND d.column_name = u.column_name
  WHERE u.table_name = 'usage_records'
  GROUP BY nth
), firsts AS (
  SELECT record_id, min(nth) AS nth
  FROM delivered JOIN faults USING (nth)
  WHERE missing IS NULL AND mistyped IS NULL AND record_id NOT IN (SELECT record_id FROM usage_records)
  GROUP BY record_id
)
SELECT 'usage_delivery_' || nth AS delivery, missing IS NULL AND mistyped IS NULL AS accepted,
       COALESCE(missing, []) AS missing_columns, COALESCE(mistyped, []) AS mistyped_columns,
       (SELECT count(*) FROM delivered d WHERE d.nth = f.nth) AS delivered_rows,
       (SELECT count(*) FROM firsts r WHERE r.nth = f.nth) AS new_records
FROM faults f
