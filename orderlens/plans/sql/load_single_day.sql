-- Stored orders per creation month after loading the landings of 2026-12-10, and whether orders came, changed or left.
WITH feed AS (
    SELECT landing_id, any_value(order_id) AS order_id, any_value(fetched_at) AS fetched_at, any_value(body) AS body
    FROM order_feed WHERE fetched_at::DATE = DATE '2026-12-10' GROUP BY landing_id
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
, latest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version_ts DESC NULLS LAST, fetched_at DESC, landing_id DESC) = 1
)
, loaded AS (
    SELECT l.order_id, date_trunc('month', CASE WHEN regexp_matches(doc->>'$.creationDate', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:?\d{2})$')
                THEN timezone('UTC', try_cast(doc->>'$.creationDate' AS TIMESTAMPTZ)) END)::DATE AS month
    FROM latest l LEFT JOIN shop_orders s USING (order_id)
    WHERE s.last_change_ts IS NULL OR l.version_ts >= s.last_change_ts
), after_load AS (
    SELECT order_id, month, true AS fresh FROM loaded
    UNION ALL
    SELECT order_id, date_trunc('month', creation_ts)::DATE, false FROM shop_orders ANTI JOIN loaded USING (order_id)
), gone AS (
    SELECT date_trunc('month', s.creation_ts)::DATE AS month
    FROM shop_orders s JOIN loaded l USING (order_id) WHERE date_trunc('month', s.creation_ts)::DATE IS DISTINCT FROM l.month
), all_months AS (
    SELECT month, 1 AS orders, fresh::INT AS loaded, 0 AS gone FROM after_load
    UNION ALL SELECT month, 0, 0, 1 FROM gone
)
SELECT month AS created_month, sum(orders)::BIGINT AS orders, sum(loaded)::BIGINT AS loaded, sum(loaded) + sum(gone) > 0 AS rewritten
FROM all_months GROUP BY month
