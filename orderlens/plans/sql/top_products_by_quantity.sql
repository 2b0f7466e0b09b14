-- The 20 best-selling (sku, product) pairs by quantity, then revenue.
WITH agg AS (
  SELECT l.sku_id, l.product_id, coalesce(sum(l.quantity), 0) AS quantity,
         coalesce(sum(coalesce(l.selling_price, l.price, 0) * l.quantity), 0) AS revenue
  FROM order_lines l WHERE l.order_id IN (SELECT order_id FROM shop_orders WHERE sales_channel = '1' AND timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30') GROUP BY 1, 2)
SELECT a.sku_id, a.product_id, k.name AS sku_name, p.name AS product_name, a.quantity::BIGINT AS quantity, a.revenue::BIGINT AS revenue
FROM agg a LEFT JOIN catalog_skus k ON k.sku_id = a.sku_id LEFT JOIN catalog_products p ON p.product_id = a.product_id
ORDER BY a.quantity DESC, a.revenue DESC, a.sku_id ASC NULLS LAST, a.product_id ASC NULLS LAST LIMIT 20
