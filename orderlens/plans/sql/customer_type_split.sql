-- Customers, orders, revenue and truncated average per customer type.
WITH j AS (
  SELECT o.customer_id, o.total_value, s.is_corporate FROM shop_orders o JOIN shoppers s ON s.customer_id = o.customer_id
  WHERE sales_channel = '1' AND timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'),
t AS (SELECT * FROM (VALUES ('pf', false), ('pj', true)) v(customer_type, is_corporate)),
agg AS (SELECT is_corporate, count(DISTINCT customer_id) AS c, count(*) AS n, coalesce(sum(total_value), 0) AS r FROM j GROUP BY 1)
SELECT t.customer_type, coalesce(c, 0)::BIGINT AS total_customers, coalesce(n, 0)::BIGINT AS total_orders,
       coalesce(r, 0)::BIGINT AS total_revenue,
       CASE WHEN coalesce(n, 0) = 0 THEN 0 ELSE trunc(r / n) END::BIGINT AS avg_order_value
FROM t LEFT JOIN agg USING (is_corporate) ORDER BY 1
