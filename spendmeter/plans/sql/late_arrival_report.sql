-- In-window usage by landing-delay bucket.
, b AS (
  SELECT contract_id, usage_quantity, date_diff('day', usage_date, ingestion_date) AS lag FROM in_window
)
SELECT contract_id, CASE WHEN lag < 0 THEN 'negative' WHEN lag = 0 THEN '0' WHEN lag = 1 THEN '1' WHEN lag = 2 THEN '2'
                         WHEN lag <= 7 THEN '3-7' WHEN lag <= 30 THEN '8-30' ELSE '31+' END AS lag_bucket,
       COUNT(*) AS usage_rows, SUM(usage_quantity) AS dbus
FROM b GROUP BY ALL
