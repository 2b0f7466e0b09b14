-- Exact distinct active customers per month; the estimate must lie within 5% of it.
WITH act AS (SELECT DISTINCT customer_id, date_trunc('month', timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date)::DATE AS month FROM shop_orders WHERE sales_channel = '1' AND timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' AND customer_id IS NOT NULL),
spine AS (SELECT unnest(generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month)
SELECT s.month, count(a.customer_id)::DOUBLE AS customers_estimate
FROM spine s LEFT JOIN act a USING (month) GROUP BY 1 ORDER BY 1
