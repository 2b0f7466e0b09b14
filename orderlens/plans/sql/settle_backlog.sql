-- The 50 oldest pending entries with attempts left, tried against the valid landed documents.
WITH feed AS (
    SELECT landing_id, any_value(order_id) AS order_id, any_value(body) AS body
    FROM order_feed GROUP BY landing_id
), d AS (
    SELECT order_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS doc FROM feed
), k AS (
    SELECT order_id, doc, NULLIF(doc->>'$.orderId', '') AS doc_order_id,
           list_filter(list_transform(json_extract(doc, '$.items[*]'),
                       lambda it: coalesce(NULLIF(it->>'$.uniqueId', ''), NULLIF(it->>'$.id', ''))),
                       lambda x: x IS NOT NULL) AS item_keys
    FROM d
), loadable AS (
    SELECT DISTINCT order_id FROM k
    WHERE doc IS NOT NULL AND doc_order_id = order_id AND len(list_distinct(item_keys)) = len(item_keys)
), picked AS (
    SELECT order_id, attempts FROM order_queue
    WHERE processing_status = 'pending' AND attempts < 3
    ORDER BY created_at, order_id LIMIT 50
)
SELECT p.order_id,
       CASE WHEN l.order_id IS NOT NULL THEN 'loaded' ELSE 'failed' END AS outcome,
       CASE WHEN l.order_id IS NOT NULL THEN p.attempts ELSE p.attempts + 1 END AS attempts
FROM picked p LEFT JOIN loadable l ON p.order_id = l.order_id
