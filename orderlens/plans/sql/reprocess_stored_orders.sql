-- Stored orders that have a valid landing, as counts and a success rate.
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
)
SELECT count(*)::BIGINT AS orders,
       count(v.order_id)::BIGINT AS processed,
       (count(*) - count(v.order_id))::BIGINT AS errors,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round(count(v.order_id) * 100.0 / count(*), 2) END::DOUBLE AS success_rate
FROM shop_orders s LEFT JOIN (SELECT DISTINCT order_id FROM valid) v ON v.order_id = s.order_id
