-- The 20 customers with the highest revenue in the report window.
WITH agg AS (
  SELECT customer_id, count(*) AS orders, coalesce(sum(total_value), 0) AS revenue
  FROM shop_orders WHERE sales_channel = '1' AND timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' GROUP BY 1)
SELECT a.customer_id, s.email,
       coalesce(nullif(concat_ws(' ', nullif(s.first_name, ''), nullif(s.last_name, '')), ''), '') AS name,
       a.orders::BIGINT AS orders, a.revenue::BIGINT AS revenue
FROM agg a LEFT JOIN shoppers s ON s.customer_id = a.customer_id
ORDER BY a.revenue DESC, a.customer_id ASC NULLS LAST LIMIT 20
