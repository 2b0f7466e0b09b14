-- Exact quantiles: the smallest total v with at least q * n totals at most v.
WITH v AS (
  SELECT total_value, row_number() OVER (ORDER BY total_value) AS rn, count(*) OVER () AS n
  FROM shop_orders WHERE sales_channel = '1' AND timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' AND total_value IS NOT NULL)
SELECT min(total_value) FILTER (WHERE rn >= 0.5 * n)::DOUBLE AS p50,
       min(total_value) FILTER (WHERE rn >= 0.9 * n)::DOUBLE AS p90,
       min(total_value) FILTER (WHERE rn >= 0.99 * n)::DOUBLE AS p99
FROM v
