-- Customers scored 1 to 5 by the share of customers with a strictly lower value.
WITH c AS (
    SELECT customer_id, max(timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date) AS last_order_date,
           count(*) AS orders, coalesce(sum(total_value), 0)::BIGINT AS revenue
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND sales_channel = '1' AND timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'
    GROUP BY customer_id
)
SELECT customer_id, last_order_date, orders, revenue,
       1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS monetary_score
FROM c
