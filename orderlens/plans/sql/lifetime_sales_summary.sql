-- One-row revenue summary of channel '1' over all history.
SELECT count(*)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS customers,
       coalesce(sum(total_value), 0)::BIGINT AS total_revenue,
       CASE WHEN count(*) = 0 THEN 0 ELSE floor(coalesce(sum(total_value), 0) / count(*) + 0.5)::BIGINT END AS avg_order_value,
       coalesce(sum(items_value), 0)::BIGINT AS items_value, coalesce(sum(shipping_value), 0)::BIGINT AS shipping_value,
       coalesce(sum(discounts_value), 0)::BIGINT AS discounts_value, coalesce(sum(tax_value), 0)::BIGINT AS tax_value
FROM shop_orders WHERE sales_channel = '1'
