-- References that match no parent key, counted per referring value; NULL references are skipped.
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, c.order_id AS orphan_value, count(*)::BIGINT AS rows
FROM order_lines c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id) GROUP BY c.order_id
UNION ALL
SELECT 'order_payments', 'order_id', c.order_id, count(*)
FROM order_payments c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id) GROUP BY c.order_id
UNION ALL
SELECT 'order_shipments', 'order_id', c.order_id, count(*)
FROM order_shipments c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id) GROUP BY c.order_id
UNION ALL
SELECT 'order_benefits', 'order_id', c.order_id, count(*)
FROM order_benefits c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id) GROUP BY c.order_id
UNION ALL
SELECT 'shop_orders', 'customer_id', c.customer_id, count(*)
FROM shop_orders c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers p WHERE p.customer_id = c.customer_id) GROUP BY c.customer_id
UNION ALL
SELECT 'order_lines', 'sku_id', c.sku_id, count(*)
FROM order_lines c WHERE c.sku_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog_skus p WHERE p.sku_id = c.sku_id) GROUP BY c.sku_id
UNION ALL
SELECT 'order_lines', 'product_id', c.product_id, count(*)
FROM order_lines c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog_products p WHERE p.product_id = c.product_id) GROUP BY c.product_id
UNION ALL
SELECT 'catalog_skus', 'product_id', c.product_id, count(*)
FROM catalog_skus c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog_products p WHERE p.product_id = c.product_id) GROUP BY c.product_id
