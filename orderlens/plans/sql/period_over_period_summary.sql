-- Monthly orders and revenue beside the previous month and the same month a year earlier.
WITH monthly AS (
  SELECT date_trunc('month', timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date)::DATE AS month, count(*) AS orders, coalesce(sum(total_value), 0) AS revenue
  FROM shop_orders WHERE sales_channel = '1' AND creation_ts IS NOT NULL GROUP BY 1),
spine AS (SELECT unnest(generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month)
SELECT s.month, coalesce(c.orders, 0)::BIGINT AS orders, coalesce(c.revenue, 0)::BIGINT AS revenue,
       coalesce(p.revenue, 0)::BIGINT AS prev_month_revenue, coalesce(y.revenue, 0)::BIGINT AS prev_year_revenue
FROM spine s LEFT JOIN monthly c ON c.month = s.month
LEFT JOIN monthly p ON p.month = (s.month - INTERVAL 1 MONTH)::DATE
LEFT JOIN monthly y ON y.month = (s.month - INTERVAL 12 MONTH)::DATE
ORDER BY s.month
