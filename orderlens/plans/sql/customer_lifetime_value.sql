-- Orders, revenue, first and last order dates and average order value per customer over all history.
SELECT customer_id, count(*)::BIGINT AS orders, coalesce(sum(total_value), 0)::BIGINT AS revenue,
       min(timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date) AS first_order_date, max(timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date) AS last_order_date,
       floor(coalesce(sum(total_value), 0) / count(*) + 0.5)::BIGINT AS avg_order_value
FROM shop_orders WHERE sales_channel = '1' AND customer_id IS NOT NULL GROUP BY 1
