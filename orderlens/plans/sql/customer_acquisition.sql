-- Customers whose first-ever order is inside the window, and those who first bought before it.
WITH firsts AS (
  SELECT customer_id, min(timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date) AS first FROM shop_orders
  WHERE sales_channel = '1' AND customer_id IS NOT NULL AND creation_ts IS NOT NULL GROUP BY 1)
SELECT count(*) FILTER (WHERE first BETWEEN DATE '2025-07-01' AND DATE '2026-06-30')::BIGINT AS new_customers,
       count(*) FILTER (WHERE first < DATE '2025-07-01')::BIGINT AS returning_customers
FROM firsts
