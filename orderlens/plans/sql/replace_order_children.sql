-- Child row counts per order after reloaded orders take their new document's children.
WITH feed AS (
    SELECT landing_id, any_value(order_id) AS order_id, any_value(fetched_at) AS fetched_at, any_value(body) AS body
    FROM order_feed GROUP BY landing_id
), d AS (
    SELECT landing_id, order_id, fetched_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS doc
    FROM feed
), k AS (
    SELECT *, list_filter(list_transform(json_extract(doc, '$.items[*]'),
                          lambda it: coalesce(NULLIF(it->>'$.uniqueId', ''), NULLIF(it->>'$.id', ''))),
                          lambda x: x IS NOT NULL) AS item_keys
    FROM d
), valid AS (
    SELECT landing_id, order_id, fetched_at, doc,
           CASE WHEN regexp_matches(doc->>'$.lastChange', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:?\d{2})$')
                THEN date_trunc('millisecond', timezone('UTC', try_cast(doc->>'$.lastChange' AS TIMESTAMPTZ))) END AS version_ts
    FROM k
    WHERE doc IS NOT NULL AND NULLIF(doc->>'$.orderId', '') = order_id AND len(list_distinct(item_keys)) = len(item_keys)
), latest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version_ts DESC NULLS LAST, fetched_at DESC, landing_id DESC) = 1
)
, reloaded AS (
    SELECT l.order_id, l.doc FROM latest l LEFT JOIN shop_orders s ON s.order_id = l.order_id
    WHERE s.order_id IS NULL OR s.last_change_ts IS NULL
       OR (l.version_ts IS NOT NULL AND l.version_ts >= s.last_change_ts)
), ids AS (
    SELECT order_id FROM shop_orders UNION SELECT order_id FROM reloaded
), stored AS (
    SELECT i.order_id,
           (SELECT count(*) FROM order_lines c WHERE c.order_id = i.order_id) AS lines,
           (SELECT count(*) FROM order_payments c WHERE c.order_id = i.order_id) AS payments,
           (SELECT count(*) FROM order_shipments c WHERE c.order_id = i.order_id) AS shipments,
           (SELECT count(*) FROM order_benefits c WHERE c.order_id = i.order_id) AS benefits
    FROM ids i
)
SELECT s.order_id,
       (CASE WHEN r.order_id IS NOT NULL THEN coalesce(json_array_length(r.doc, '$.items'), 0) ELSE s.lines END)::BIGINT AS lines,
       (CASE WHEN r.order_id IS NOT NULL
             THEN coalesce(list_sum(list_transform(json_extract(r.doc, '$.paymentData.transactions[*]'),
                                                   lambda t: coalesce(json_array_length(t, '$.payments'), 0))), 0)
             ELSE s.payments END)::BIGINT AS payments,
       (CASE WHEN r.order_id IS NOT NULL THEN coalesce(json_array_length(r.doc, '$.shippingData.logisticsInfo'), 0)
             ELSE s.shipments END)::BIGINT AS shipments,
       (CASE WHEN r.order_id IS NOT NULL THEN coalesce(json_array_length(r.doc, '$.ratesAndBenefitsData.benefits'), 0)
             ELSE s.benefits END)::BIGINT AS benefits
FROM stored s LEFT JOIN reloaded r ON r.order_id = s.order_id
