-- Customers per first month inside the window and order month.
WITH act AS (SELECT DISTINCT customer_id, date_trunc('month', timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date)::DATE AS month FROM shop_orders WHERE sales_channel = '1' AND timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' AND customer_id IS NOT NULL),
spine AS (SELECT unnest(generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month),
coh AS (SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY 1)
SELECT c.cohort_month, a.month AS order_month, count(*)::BIGINT AS customers
FROM act a JOIN coh c ON c.customer_id = a.customer_id AND a.month >= c.cohort_month
GROUP BY 1, 2 ORDER BY 1, 2
