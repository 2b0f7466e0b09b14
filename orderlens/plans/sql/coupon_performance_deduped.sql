-- Orders and revenue per benefit coupon code, each order's total counted once per code.
WITH pairs AS (
  SELECT DISTINCT b.coupon_code AS code, o.order_id, o.total_value
  FROM shop_orders o LEFT JOIN order_benefits b ON b.order_id = o.order_id WHERE sales_channel = '1' AND timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30')
SELECT coalesce(code, '(sem cupom)') AS coupon_code, orders, revenue FROM (
  SELECT code, count(*)::BIGINT AS orders, coalesce(sum(total_value), 0)::BIGINT AS revenue
  FROM pairs GROUP BY 1 ORDER BY revenue DESC, code ASC NULLS LAST LIMIT 200)
