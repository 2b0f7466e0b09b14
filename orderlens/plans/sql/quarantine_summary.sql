-- Rejected landings per day and reason, beside all landings of the day.
WITH feed AS (
    SELECT landing_id, any_value(order_id) AS order_id, any_value(body) AS body,
           timezone('America/Sao_Paulo', timezone('UTC', any_value(fetched_at)))::date AS day
    FROM order_feed GROUP BY landing_id
), d AS (
    SELECT landing_id, order_id, day,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS doc
    FROM feed
), k AS (
    SELECT landing_id, order_id, day, doc, NULLIF(doc->>'$.orderId', '') AS doc_order_id,
           list_filter(list_transform(json_extract(doc, '$.items[*]'),
                       lambda it: coalesce(NULLIF(it->>'$.uniqueId', ''), NULLIF(it->>'$.id', ''))),
                       lambda x: x IS NOT NULL) AS item_keys
    FROM d
), r AS (
    SELECT landing_id, order_id, day,
           CASE WHEN doc IS NULL THEN 'invalid_json'
                WHEN doc_order_id IS NULL THEN 'missing_order_id'
                WHEN doc_order_id <> order_id THEN 'order_id_mismatch'
                WHEN len(list_distinct(item_keys)) < len(item_keys) THEN 'repeated_item_key'
           END AS reason
    FROM k
)
SELECT r.day, reason, count(*) AS rejected_landings, count(DISTINCT order_id) AS rejected_orders,
       any_value(a.n) AS day_landings
FROM r JOIN (SELECT day, count(*) AS n FROM r GROUP BY day) a ON a.day = r.day
WHERE reason IS NOT NULL GROUP BY r.day, reason
