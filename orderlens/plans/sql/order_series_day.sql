-- Orders and revenue per local day of the report window.
SELECT strftime(timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date, '%Y-%m-%d') AS period, count(*)::BIGINT AS orders, coalesce(sum(total_value), 0)::BIGINT AS revenue
FROM shop_orders WHERE sales_channel = '1' AND timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' 
GROUP BY 1 ORDER BY 1
