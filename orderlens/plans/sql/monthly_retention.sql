-- Active, previous-month and retained customers per month of the window.
WITH act AS (SELECT DISTINCT customer_id, date_trunc('month', timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date)::DATE AS month FROM shop_orders WHERE sales_channel = '1' AND timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' AND customer_id IS NOT NULL),
spine AS (SELECT unnest(generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month),
cur AS (SELECT month, count(*) AS n FROM act GROUP BY 1),
ret AS (SELECT a.month, count(*) AS n FROM act a JOIN act b ON a.customer_id = b.customer_id
        AND b.month = (a.month - INTERVAL 1 MONTH)::DATE GROUP BY 1)
SELECT s.month, coalesce(c.n, 0)::BIGINT AS customers, coalesce(p.n, 0)::BIGINT AS previous_customers,
       coalesce(r.n, 0)::BIGINT AS retained_customers
FROM spine s LEFT JOIN cur c ON c.month = s.month
LEFT JOIN cur p ON p.month = (s.month - INTERVAL 1 MONTH)::DATE
LEFT JOIN ret r ON r.month = s.month ORDER BY 1
