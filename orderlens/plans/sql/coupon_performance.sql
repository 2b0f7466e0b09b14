-- Orders and revenue per benefit coupon code, the order total added once per benefit row.
SELECT coalesce(code, '(sem cupom)') AS coupon_code, orders, revenue FROM (
  SELECT b.coupon_code AS code, count(DISTINCT o.order_id)::BIGINT AS orders, coalesce(sum(o.total_value), 0)::BIGINT AS revenue
  FROM shop_orders o LEFT JOIN order_benefits b ON b.order_id = o.order_id
  WHERE sales_channel = '1' AND timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' GROUP BY 1 ORDER BY revenue DESC, code ASC NULLS LAST LIMIT 200)
