-- Orders, revenue and discount per promotion name and type.
SELECT coalesce(b.name, '(sem promocao)') AS promotion_name, b.type AS promotion_type,
       count(DISTINCT o.order_id)::BIGINT AS orders, coalesce(sum(o.total_value), 0)::BIGINT AS revenue,
       coalesce(sum(b.value), 0)::BIGINT AS discount
FROM shop_orders o LEFT JOIN order_benefits b ON b.order_id = o.order_id
WHERE sales_channel = '1' AND timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' GROUP BY 1, 2
ORDER BY revenue DESC, promotion_name ASC NULLS LAST, promotion_type ASC NULLS LAST LIMIT 200
