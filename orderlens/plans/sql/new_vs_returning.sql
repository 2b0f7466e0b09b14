-- Active customers per month split by whether their first-ever month is this one.
WITH act AS (SELECT DISTINCT customer_id, date_trunc('month', timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date)::DATE AS month FROM shop_orders WHERE sales_channel = '1' AND timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' AND customer_id IS NOT NULL),
spine AS (SELECT unnest(generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month),
firsts AS (SELECT customer_id, min(date_trunc('month', timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date))::DATE AS first_month FROM shop_orders
           WHERE sales_channel = '1' AND customer_id IS NOT NULL AND creation_ts IS NOT NULL GROUP BY 1),
agg AS (SELECT a.month, count(*) FILTER (WHERE f.first_month = a.month) AS n,
               count(*) FILTER (WHERE f.first_month < a.month) AS r
        FROM act a JOIN firsts f USING (customer_id) GROUP BY 1)
SELECT s.month, coalesce(n, 0)::BIGINT AS new_customers, coalesce(r, 0)::BIGINT AS returning_customers
FROM spine s LEFT JOIN agg USING (month) ORDER BY 1
