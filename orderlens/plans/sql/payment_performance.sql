-- Payments and paid value per payment group and method.
SELECT payment_group, payment_name, count(*)::BIGINT AS payments, coalesce(sum(value), 0)::BIGINT AS revenue
FROM order_payments WHERE order_id IN (SELECT order_id FROM shop_orders WHERE sales_channel = '1' AND timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30')
GROUP BY 1, 2 ORDER BY revenue DESC, payment_group ASC NULLS LAST, payment_name ASC NULLS LAST LIMIT 20
