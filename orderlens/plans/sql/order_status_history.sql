-- Periods between status changes over an order's landed versions and its stored row.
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
    SELECT landing_id, order_id, fetched_at, NULLIF(doc->>'$.status', '') AS status,
           CASE WHEN regexp_matches(doc->>'$.lastChange', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:?\d{2})$')
                THEN date_trunc('millisecond', timezone('UTC', try_cast(doc->>'$.lastChange' AS TIMESTAMPTZ))) END AS version_ts
    FROM k
    WHERE doc IS NOT NULL AND doc_order_id = order_id AND len(list_distinct(item_keys)) = len(item_keys)
), every AS (
    SELECT order_id, version_ts AS ts, 1 AS landed, fetched_at, landing_id, status FROM valid
    UNION ALL
    SELECT order_id, date_trunc('millisecond', last_change_ts), 0, NULL, NULL, NULLIF(status, '') FROM shop_orders
), one AS (
    SELECT order_id, ts, status FROM every WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, ts
                               ORDER BY landed DESC, fetched_at DESC NULLS LAST, landing_id DESC NULLS LAST, status DESC NULLS LAST) = 1
), starts AS (
    SELECT order_id, status, ts FROM one
    WINDOW w AS (PARTITION BY order_id ORDER BY ts)
    QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
)
SELECT order_id, status, ts AS valid_from, lead(ts) OVER (PARTITION BY order_id ORDER BY ts) AS valid_to FROM starts
