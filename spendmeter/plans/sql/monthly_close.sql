-- Each record's first month that is not before its usage and closes, 5 days after its end, no earlier than it landed.
, months AS (
  SELECT CAST(m AS DATE) AS month
  FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2040-01-01', INTERVAL 1 MONTH) AS s(m)
), landings AS (
  SELECT record_id, min(ingestion_date) AS landed FROM usage_records WHERE ingestion_date <= {{known_on}} GROUP BY record_id
), once AS (
  SELECT DISTINCT ON (record_id) * FROM usage_records WHERE ingestion_date <= {{known_on}}
), priced AS (
  SELECT c.contract_id, u.record_id, u.usage_date,
         CAST(CAST(CAST(u.usage_quantity AS DECIMAL(19,6)) * p.list_price_usd AS DECIMAL(31,12))
              * (1 - COALESCE(d.discount_pct, CAST(0 AS DECIMAL(5,4)))) AS DECIMAL(38,16)) AS cost
  FROM once u
  JOIN valid_contracts c ON u.account_id = c.account_id AND u.usage_date BETWEEN c.contract_start AND c.contract_end
  JOIN price_versions p ON u.sku_name = p.price_sku AND p.price_start_date <= u.usage_date
   AND (p.price_end_date IS NULL OR u.usage_date < p.price_end_date)
  LEFT JOIN discount_rates d ON d.contract_id = c.contract_id AND d.product_group = u.billing_origin_product
  WHERE u.usage_unit = 'DBU'
), bookings AS (
  SELECT record_id, min(month) AS booked_month
  FROM landings JOIN once USING (record_id)
  JOIN months ON month >= date_trunc('month', usage_date) AND last_day(month) + 5 >= landed
  GROUP BY record_id
)
SELECT contract_id, booked_month,
       COALESCE(sum(cost) FILTER (date_trunc('month', usage_date) = booked_month), 0) AS on_time_usd,
       COALESCE(sum(cost) FILTER (date_trunc('month', usage_date) <> booked_month), 0) AS adjustment_usd,
       COALESCE(sum(cost), 0) AS booked_usd
FROM priced JOIN bookings USING (record_id)
GROUP BY contract_id, booked_month
