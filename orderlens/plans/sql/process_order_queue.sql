-- The backlog after trying every pending entry with attempts left: loaded ones leave, others are marked failed.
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
), loadable AS (
    SELECT DISTINCT order_id FROM valid
), picked AS (
    SELECT order_id FROM order_queue WHERE processing_status = 'pending' AND attempts < 3
)
SELECT q.order_id,
       CASE WHEN p.order_id IS NOT NULL THEN 'failed' ELSE q.processing_status END AS processing_status,
       CASE WHEN p.order_id IS NOT NULL THEN q.attempts + 1 ELSE q.attempts END AS attempts,
       CASE WHEN p.order_id IS NOT NULL THEN 'no valid landed document' ELSE q.last_error END AS last_error
FROM order_queue q LEFT JOIN picked p ON p.order_id = q.order_id
WHERE NOT (p.order_id IS NOT NULL AND q.order_id IN (SELECT order_id FROM loadable))
