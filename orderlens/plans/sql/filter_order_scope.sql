-- Stored orders of the standard report scope with their local creation date.
SELECT order_id, timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date AS local_date FROM shop_orders WHERE sales_channel = '1' AND timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'
