-- Coupon, delivery place and number of benefits with a coupon, from the kept document or else the stored rows.
WITH kept AS (
    SELECT order_id, body::JSON AS doc FROM order_originals
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND body::JSON->>'$.orderId' = order_id
), parts AS (
    SELECT order_id, NULLIF(doc->>'$.marketingData.coupon', '') AS coupon,
           NULLIF(doc->>'$.shippingData.address.city', '') AS city, NULLIF(doc->>'$.shippingData.address.state', '') AS state,
           list_filter(list_transform(json_extract(doc, '$.ratesAndBenefitsData.rateAndBenefitsIdentifiers[*]'),
                       lambda i: NULLIF(i->'matchedParameters'->>'couponCode@Marketing', '')), lambda c: c IS NOT NULL)[1] AS identified,
           list_transform(json_extract(doc, '$.ratesAndBenefitsData.benefits[*]'), lambda b: NULLIF(b->>'$.couponCode', '')) AS codes
    FROM kept
), stored AS (
    SELECT order_id, count(coupon_code) AS coded FROM order_benefits GROUP BY order_id
)
SELECT o.order_id,
       CASE WHEN p.order_id IS NOT NULL THEN p.coupon ELSE o.coupon END AS coupon,
       p.city AS delivery_city, p.state AS delivery_state,
       CASE WHEN p.order_id IS NULL THEN coalesce(s.coded, 0)
            WHEN coalesce(p.identified, p.coupon) IS NOT NULL THEN coalesce(len(p.codes), 0)
            ELSE coalesce(len(list_filter(p.codes, lambda c: c IS NOT NULL)), 0) END AS coupon_benefits
FROM shop_orders o LEFT JOIN parts p USING (order_id) LEFT JOIN stored s USING (order_id)
