-- Valid landings fetched after a strictly newer version of the same order had been fetched.
WITH feed AS (
    SELECT landing_id, any_value(order_id) AS order_id, any_value(fetched_at) AS fetched_at, any_value(body) AS body
    FROM order_feed GROUP BY landing_id
), d AS (
    SELECT landing_id, order_id, fetched_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS doc
    FROM feed
), k AS (
    SELECT landing_id, order_id, fetched_at, doc, NULLIF(doc->>'$.orderId', '') AS doc_order_id,
           list_filter(list_transform(json_extract(doc, '$.items[*]'),
                       lambda it: coalesce(NULLIF(it->>'$.uniqueId', ''), NULLIF(it->>'$.id', ''))),
                       lambda x: x IS NOT NULL) AS item_keys
    FROM d
), valid AS (
    SELECT landing_id, order_id, fetched_at,
           CASE WHEN regexp_matches(doc->>'$.lastChange', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:?\d{2})$')
                THEN date_trunc('millisecond', timezone('UTC', try_cast(doc->>'$.lastChange' AS TIMESTAMPTZ))) END AS version_ts
    FROM k
    WHERE doc IS NOT NULL AND doc_order_id = order_id AND len(list_distinct(item_keys)) = len(item_keys)
)
SELECT a.landing_id, a.order_id, a.version_ts, max(b.version_ts) AS newer_version_ts
FROM valid a JOIN valid b ON a.order_id = b.order_id AND b.fetched_at < a.fetched_at
WHERE a.version_ts IS NOT NULL
GROUP BY a.landing_id, a.order_id, a.version_ts
HAVING max(b.version_ts) > a.version_ts
