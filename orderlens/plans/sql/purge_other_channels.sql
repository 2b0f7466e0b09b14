-- Rows removed and kept per table when orders of channels other than '1' (or none) are purged.
WITH purged AS (
    SELECT order_id FROM shop_orders WHERE sales_channel IS DISTINCT FROM '1'
)
SELECT 'shop_orders' AS table_name,
       count(*) FILTER (WHERE sales_channel IS DISTINCT FROM '1')::BIGINT AS deleted,
       count(*) FILTER (WHERE sales_channel = '1')::BIGINT AS kept
FROM shop_orders
UNION ALL
SELECT 'order_lines', count(*) FILTER (WHERE order_id IN (SELECT order_id FROM purged)),
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM purged)) FROM order_lines
UNION ALL
SELECT 'order_payments', count(*) FILTER (WHERE order_id IN (SELECT order_id FROM purged)),
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM purged)) FROM order_payments
UNION ALL
SELECT 'order_shipments', count(*) FILTER (WHERE order_id IN (SELECT order_id FROM purged)),
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM purged)) FROM order_shipments
UNION ALL
SELECT 'order_benefits', count(*) FILTER (WHERE order_id IN (SELECT order_id FROM purged)),
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM purged)) FROM order_benefits
