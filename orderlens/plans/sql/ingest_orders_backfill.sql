-- Outcome of a backfill load for each listed order it selects (as of 2027-01-01 UTC, 30 days).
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
, el AS (
    SELECT p.page_id, p.fetched_at, u.h, u.pos
    FROM header_pages p, LATERAL (SELECT unnest(p.list) AS h, generate_subscripts(p.list, 1) AS pos) u
), ranked AS (
    SELECT h, row_number() OVER (PARTITION BY h.orderId ORDER BY fetched_at DESC, page_id DESC, pos ASC) AS rn
    FROM el WHERE h.orderId IS NOT NULL
), headers AS (
    SELECT h.orderId AS order_id,
           CASE WHEN regexp_matches(h.creationDate, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:?\d{2})$')
                THEN date_trunc('millisecond', timezone('UTC', try_cast(h.creationDate AS TIMESTAMPTZ))) END AS creation_ts
    FROM ranked WHERE rn = 1
), selected AS (
    SELECT * FROM headers
    WHERE creation_ts >= coalesce((SELECT min(creation_ts) FROM shop_orders) - INTERVAL 30 DAY, TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 30 DAY) AND creation_ts < coalesce((SELECT min(creation_ts) FROM shop_orders) + INTERVAL 1 DAY, TIMESTAMP '2027-01-01 00:00:00' + INTERVAL 1 DAY)
)
SELECT x.order_id, x.creation_ts,
       CASE WHEN s.order_id IS NOT NULL THEN 'skipped'
            WHEN l.order_id IS NULL THEN 'missing'
            WHEN s.order_id IS NOT NULL AND s.last_change_ts IS NOT NULL
                 AND (l.version_ts IS NULL OR s.last_change_ts > l.version_ts) THEN 'stale'
            ELSE 'loaded' END AS outcome
FROM selected x LEFT JOIN latest l ON l.order_id = x.order_id LEFT JOIN shop_orders s ON s.order_id = x.order_id
