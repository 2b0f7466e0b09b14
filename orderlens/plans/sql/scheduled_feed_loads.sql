-- Monthly loads, each against what the months before left: an order's stored version is the newest seen so far.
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
, landed AS (
    SELECT date_trunc('month', fetched_at)::DATE AS run_month, order_id FROM feed GROUP BY ALL
), newest AS (
    SELECT date_trunc('month', fetched_at)::DATE AS run_month, order_id, max(version_ts) AS version_ts FROM valid GROUP BY ALL
), judged AS (
    SELECT l.run_month, l.order_id, n.order_id IS NULL AS rejected, n.version_ts, s.order_id IS NOT NULL AS was_stored,
           greatest(s.last_change_ts, max(n.version_ts) OVER (
               PARTITION BY l.order_id ORDER BY l.run_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS stored_ts,
           count(n.order_id) OVER (PARTITION BY l.order_id ORDER BY l.run_month) = 1 AS first_valid
    FROM landed l LEFT JOIN newest n USING (run_month, order_id) LEFT JOIN shop_orders s ON s.order_id = l.order_id
), months AS (
    SELECT run_month,
           count_if(NOT rejected AND NOT coalesce(stored_ts > version_ts OR (stored_ts IS NOT NULL AND version_ts IS NULL), false)) AS loaded,
           count_if(NOT rejected AND coalesce(stored_ts > version_ts OR (stored_ts IS NOT NULL AND version_ts IS NULL), false)) AS stale,
           count_if(rejected) AS rejected,
           count_if(NOT rejected AND NOT was_stored AND first_valid) AS added
    FROM judged GROUP BY run_month
)
SELECT run_month, loaded, stale, rejected,
       ((SELECT count(*) FROM shop_orders) + sum(added) OVER (ORDER BY run_month))::BIGINT AS stored_orders
FROM months
