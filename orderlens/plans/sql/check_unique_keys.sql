-- Key values held by more than one row; rows with a NULL key column never count.
SELECT 'shop_orders' AS table_name, 'order_id' AS key_columns, order_id AS key_value, count(*)::BIGINT AS occurrences
FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_lines', 'order_id,unique_item_id', order_id || '|' || unique_item_id, count(*)
FROM order_lines WHERE order_id IS NOT NULL AND unique_item_id IS NOT NULL GROUP BY order_id, unique_item_id HAVING count(*) > 1
UNION ALL
SELECT 'shoppers', 'customer_id', customer_id, count(*) FROM shoppers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'shoppers', 'profile_id', profile_id, count(*) FROM shoppers WHERE profile_id IS NOT NULL GROUP BY profile_id HAVING count(*) > 1
UNION ALL
SELECT 'shoppers', 'email', email, count(*) FROM shoppers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'catalog_products', 'product_id', product_id, count(*) FROM catalog_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'catalog_skus', 'sku_id', sku_id, count(*) FROM catalog_skus WHERE sku_id IS NOT NULL GROUP BY sku_id HAVING count(*) > 1
UNION ALL
SELECT 'order_queue', 'order_id', order_id, count(*) FROM order_queue WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
