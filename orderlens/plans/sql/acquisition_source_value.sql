-- Lifetime purchases by source and month of each customer's first order.
WITH o AS (
    SELECT *, timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date AS day,
           row_number() OVER (PARTITION BY customer_id ORDER BY creation_ts, order_id) AS nth
    FROM shop_orders WHERE sales_channel = '1' AND customer_id IS NOT NULL AND creation_ts IS NOT NULL
), f AS (
    SELECT customer_id, date_trunc('month', day)::date AS first_month,
           CASE WHEN coalesce(utm_source, '') IN ('', '(none)') THEN 'Direto' ELSE utm_source END AS source
    FROM o WHERE nth = 1
)
SELECT f.source, first_month, count(DISTINCT customer_id) AS customers,
       count(DISTINCT CASE WHEN nth = 2 THEN customer_id END) AS repeat_customers,
       count(*) AS orders, coalesce(sum(total_value), 0)::BIGINT AS revenue
FROM o JOIN f USING (customer_id) GROUP BY f.source, first_month
