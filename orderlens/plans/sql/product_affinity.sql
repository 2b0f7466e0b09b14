-- SKU pairs that share an order of the report window, with their lift.
WITH b AS (
    SELECT DISTINCT order_id, sku_id FROM order_lines
    WHERE sku_id IS NOT NULL AND order_id IN (
        SELECT order_id FROM shop_orders WHERE sales_channel = '1' AND timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30')
), s AS (SELECT sku_id, count(*) AS n FROM b GROUP BY sku_id),
p AS (
    SELECT x.sku_id AS sku_a, y.sku_id AS sku_b, count(*) AS orders
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku_id < y.sku_id GROUP BY 1, 2
)
SELECT sku_a, sku_b, orders, a.n AS orders_a, c.n AS orders_b,
       orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (a.n::DOUBLE * c.n) AS lift
FROM p JOIN s a ON a.sku_id = sku_a JOIN s c ON c.sku_id = sku_b
