-- Daily spend over the deduplicated priced rows of all landed usage.
, dedup AS (SELECT * FROM usage_records WHERE usage_unit = 'DBU' QUALIFY ROW_NUMBER() OVER (PARTITION BY record_id) = 1),
w2 AS (
  SELECT c.contract_id, u.* FROM dedup u JOIN valid_contracts c
    ON u.account_id = c.account_id AND u.usage_date BETWEEN c.contract_start AND c.contract_end
), m2 AS (
  SELECT w2.*, p.list_price_usd FROM w2 JOIN price_versions p ON w2.sku_name = p.price_sku
   AND p.price_start_date <= w2.usage_date AND (p.price_end_date IS NULL OR w2.usage_date < p.price_end_date)
), f2 AS (
  SELECT m2.*, COALESCE(d.discount_pct, CAST(0 AS DECIMAL(5,4))) AS disc,
         CAST(CAST(m2.usage_quantity AS DECIMAL(19,6)) * m2.list_price_usd AS DECIMAL(31,12)) AS lc
  FROM m2 LEFT JOIN discount_rates d ON d.contract_id = m2.contract_id AND d.product_group = m2.billing_origin_product
)
SELECT contract_id, usage_date, SUM(CAST(lc * (1 - disc) AS DECIMAL(38,16))) AS daily_spend, SUM(lc) AS daily_list_cost,
       SUM(usage_quantity) AS dbus
FROM f2 GROUP BY contract_id, usage_date
