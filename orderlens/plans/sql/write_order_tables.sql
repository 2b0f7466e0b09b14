-- Row count of every table written, which equals its input row count.
SELECT 'shop_orders' AS table_name, count(*)::BIGINT AS rows FROM shop_orders
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'order_payments', count(*) FROM order_payments
UNION ALL SELECT 'order_shipments', count(*) FROM order_shipments
UNION ALL SELECT 'order_benefits', count(*) FROM order_benefits
UNION ALL SELECT 'shoppers', count(*) FROM shoppers
UNION ALL SELECT 'catalog_products', count(*) FROM catalog_products
UNION ALL SELECT 'catalog_skus', count(*) FROM catalog_skus
UNION ALL SELECT 'order_queue', count(*) FROM order_queue
