-- Sales of the report window per delivery state of the kept document.
WITH places AS (
    SELECT order_id, NULLIF(upper(trim(body::JSON->>'$.shippingData.address.state')), '') AS delivery_state
    FROM order_originals WHERE json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT delivery_state, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       coalesce(sum(total_value), 0)::BIGINT AS revenue, coalesce(sum(shipping_value), 0)::BIGINT AS shipping_value
FROM shop_orders LEFT JOIN places USING (order_id)
WHERE sales_channel = '1' AND timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'
GROUP BY delivery_state
