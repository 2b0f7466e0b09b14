-- Lines, units, list value, sold value and price-tag discounts per SKU.
SELECT sku_id, count(*)::BIGINT AS lines, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(list_price * quantity), 0)::BIGINT AS list_value,
       coalesce(sum(coalesce(selling_price, price, 0) * quantity), 0)::BIGINT AS sold_value,
       coalesce(sum(total_discount * quantity), 0)::BIGINT AS discount_value
FROM order_lines WHERE order_id IN (SELECT order_id FROM shop_orders WHERE sales_channel = '1' AND timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30') GROUP BY 1
