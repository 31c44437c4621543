-- Product-group discounts of valid contracts that match none of the contract's usage.
, seen AS (SELECT DISTINCT contract_id, billing_origin_product FROM in_window),
keys AS (SELECT DISTINCT d.contract_id, d.product_group FROM discount_rates d JOIN valid_contracts c USING (contract_id))
SELECT k.contract_id, k.product_group,
       (SELECT MIN(s.billing_origin_product) FROM seen s WHERE s.contract_id = k.contract_id
          AND upper(regexp_replace(s.billing_origin_product, '^\s+|\s+$', '', 'g')) = upper(regexp_replace(k.product_group, '^\s+|\s+$', '', 'g'))) AS near_match
FROM keys k
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.contract_id = k.contract_id AND s.billing_origin_product = k.product_group)
