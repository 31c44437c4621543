-- Which discount applies per contract and product group seen in its usage.
, seen AS (SELECT DISTINCT contract_id, billing_origin_product FROM in_window),
r AS (SELECT contract_id, product_group, COUNT(*) AS n, MAX(discount_pct) AS rate FROM discount_rates GROUP BY ALL)
SELECT s.contract_id, s.billing_origin_product AS product_group, COALESCE(r.n, 0) AS matches,
       CASE WHEN COALESCE(r.n, 0) = 0 THEN CAST(0 AS DECIMAL(5,4))
            WHEN r.n = 1 THEN COALESCE(r.rate, CAST(0 AS DECIMAL(5,4))) END AS discount_pct
FROM seen s LEFT JOIN r ON r.contract_id = s.contract_id AND r.product_group = s.billing_origin_product
