-- Orders, customers and revenue per sales channel in the report window.
SELECT sales_channel, count(*)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS customers,
       coalesce(sum(total_value), 0)::BIGINT AS revenue,
       floor(coalesce(sum(total_value), 0) / count(*) + 0.5)::BIGINT AS avg_order_value
FROM shop_orders
WHERE timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'
GROUP BY sales_channel
