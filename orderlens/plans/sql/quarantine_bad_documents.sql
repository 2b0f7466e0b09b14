-- Rejected landings with the first reason that applies.
WITH feed AS (
    SELECT landing_id, any_value(order_id) AS order_id, any_value(body) AS body
    FROM order_feed GROUP BY landing_id
), d AS (
    SELECT landing_id, order_id,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS doc
    FROM feed
), k AS (
    SELECT landing_id, order_id, doc, NULLIF(doc->>'$.orderId', '') AS doc_order_id,
           list_filter(list_transform(json_extract(doc, '$.items[*]'),
                       lambda it: coalesce(NULLIF(it->>'$.uniqueId', ''), NULLIF(it->>'$.id', ''))),
                       lambda x: x IS NOT NULL) AS item_keys
    FROM d
), r AS (
    SELECT landing_id, order_id,
           CASE WHEN doc IS NULL THEN 'invalid_json'
                WHEN doc_order_id IS NULL THEN 'missing_order_id'
                WHEN doc_order_id <> order_id THEN 'order_id_mismatch'
                WHEN len(list_distinct(item_keys)) < len(item_keys) THEN 'repeated_item_key'
           END AS reason
    FROM k
)
SELECT landing_id, order_id, reason FROM r WHERE reason IS NOT NULL
