-- Listed ids that are not stored orders, with the number of pages listing them.
SELECT u.h.orderId AS order_id, count(DISTINCT p.page_id)::BIGINT AS pages
FROM header_pages p, LATERAL (SELECT unnest(p.list) AS h) u
WHERE u.h.orderId IS NOT NULL
  AND u.h.orderId NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
GROUP BY 1
