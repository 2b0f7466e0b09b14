-- One row per logistics entry of each order's newest valid document, with its first listed SLA.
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
SELECT
    order_id,
    (i - 1)::INTEGER AS pos,
    NULLIF(li->>'$.deliveryChannel', '') AS delivery_channel,
    NULLIF(li->>'$.carrier', '') AS carrier,
    NULLIF(li->>'$.slas[0].name', '') AS shipping_sla,
    CASE WHEN json_type(li, '$.shippingPrice') IN ('BIGINT', 'UBIGINT') THEN (li->>'$.shippingPrice')::BIGINT END AS shipping_value,
    CASE WHEN regexp_matches(li->>'$.shippingEstimateDate', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:?\d{2})$')
         THEN date_trunc('millisecond', timezone('UTC', try_cast(li->>'$.shippingEstimateDate' AS TIMESTAMPTZ))) END AS shipping_estimate_ts,
    coalesce(NULLIF(doc->>'$.status', '') = 'delivered', false) AS is_delivered
FROM latest, LATERAL (SELECT unnest(json_extract(doc, '$.shippingData.logisticsInfo[*]')) AS li,
                             generate_subscripts(json_extract(doc, '$.shippingData.logisticsInfo[*]'), 1) AS i)
