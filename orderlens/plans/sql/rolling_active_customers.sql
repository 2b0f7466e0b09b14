-- Distinct channel-1 customers of the last 1, 7, 30 and 90 local days, counted directly for every day.
WITH bought AS (
    SELECT DISTINCT customer_id, timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::DATE AS d
    FROM shop_orders WHERE sales_channel = '1' AND customer_id IS NOT NULL AND creation_ts IS NOT NULL
), days AS (
    SELECT unnest(generate_series(DATE '2025-07-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS day
)
SELECT day,
       count(DISTINCT customer_id) FILTER (WHERE d = day) AS active_1,
       count(DISTINCT customer_id) FILTER (WHERE d > day - 7) AS active_7,
       count(DISTINCT customer_id) FILTER (WHERE d > day - 30) AS active_30,
       count(DISTINCT customer_id) AS active_90
FROM days LEFT JOIN bought ON d BETWEEN day - 89 AND day
GROUP BY day
