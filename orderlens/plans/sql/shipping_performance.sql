-- Shipments, order revenue and shipping value per carrier, channel and SLA.
SELECT s.carrier, s.delivery_channel, s.shipping_sla, count(*)::BIGINT AS shipments,
       coalesce(sum(o.total_value), 0)::BIGINT AS revenue, coalesce(sum(s.shipping_value), 0)::BIGINT AS shipping_value
FROM order_shipments s JOIN shop_orders o ON o.order_id = s.order_id WHERE sales_channel = '1' AND timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'
GROUP BY 1, 2, 3
ORDER BY shipments DESC, carrier ASC NULLS LAST, delivery_channel ASC NULLS LAST, shipping_sla ASC NULLS LAST LIMIT 20
