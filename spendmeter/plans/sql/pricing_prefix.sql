-- Shared CTEs for the DuckDB reference queries: valid contracts, in-window usage and priced usage (unit 'DBU').
-- Dates of timestamp instants are taken in UTC; quantities are widened before multiplying so no digit is lost.
WITH valid_contracts AS (
  SELECT *, CAST(contract_start + INTERVAL (365 * contract_years) DAY AS DATE) AS contract_end
  FROM contracts
  WHERE contract_years >= 1 AND contract_amount_usd >= 0 AND NOT isnan(contract_amount_usd)
),
price_versions AS (
  SELECT sku_name AS price_sku, price_start_time,
         CAST(timezone('UTC', price_start_time) AS DATE) AS price_start_date,
         CAST(timezone('UTC', price_end_time) AS DATE) AS price_end_date,
         pricing."default" AS list_price_usd,
         pricing.effective_list."default" AS effective_price_usd
  FROM list_prices
),
in_window AS (
  SELECT c.contract_id, u.*
  FROM usage_records u
  JOIN valid_contracts c
    ON u.account_id = c.account_id AND u.usage_date BETWEEN c.contract_start AND c.contract_end
  WHERE u.usage_unit = 'DBU'
),
matched AS (
  SELECT w.*, p.list_price_usd, p.effective_price_usd, p.price_start_time
  FROM in_window w
  JOIN price_versions p
    ON w.sku_name = p.price_sku AND p.price_start_date <= w.usage_date
   AND (p.price_end_date IS NULL OR w.usage_date < p.price_end_date)
),
priced_full AS (
  SELECT m.*,
         COALESCE(d.discount_pct, CAST(0 AS DECIMAL(5,4))) AS applied_discount,
         CAST(CAST(m.usage_quantity AS DECIMAL(19,6)) * m.list_price_usd AS DECIMAL(31,12)) AS list_cost
  FROM matched m
  LEFT JOIN discount_rates d
    ON d.contract_id = m.contract_id AND d.product_group = m.billing_origin_product
),
priced_usage AS (
  SELECT contract_id, record_id, usage_date, billing_origin_product AS product_group, sku_name,
         usage_quantity AS dbus, list_price_usd, applied_discount AS discount_pct,
         list_cost AS list_cost_usd,
         CAST(list_cost * (1 - applied_discount) AS DECIMAL(38,16)) AS contract_cost_usd
  FROM priced_full
)
