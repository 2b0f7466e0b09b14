-- Payments, paid value and orders per payment group and installments.
SELECT payment_group, installments, count(*)::BIGINT AS payments, coalesce(sum(value), 0)::BIGINT AS value,
       count(DISTINCT order_id)::BIGINT AS orders
FROM order_payments WHERE order_id IN (SELECT order_id FROM shop_orders WHERE sales_channel = '1' AND timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30') GROUP BY 1, 2
