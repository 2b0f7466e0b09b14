-- Orders that are listed but not stored, stored in an older version, or stored without a listing.
WITH el AS (
    SELECT p.page_id, p.fetched_at, u.h, u.pos
    FROM header_pages p, LATERAL (SELECT unnest(p.list) AS h, generate_subscripts(p.list, 1) AS pos) u
), listed AS (
    SELECT h.orderId AS order_id,
           CASE WHEN regexp_matches(h.lastChange, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:?\d{2})$')
                THEN date_trunc('millisecond', timezone('UTC', try_cast(h.lastChange AS TIMESTAMPTZ))) END AS changed
    FROM el WHERE h.orderId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY h.orderId ORDER BY fetched_at DESC, page_id DESC, pos) = 1
), stored AS (
    SELECT order_id, creation_ts::date AS day, date_trunc('millisecond', last_change_ts) AS changed FROM shop_orders
), problems AS (
    SELECT order_id, 'missing' AS problem, changed AS listed_change_ts, NULL AS stored_change_ts
    FROM listed WHERE order_id NOT IN (SELECT order_id FROM stored)
    UNION ALL
    SELECT order_id, 'outdated', l.changed, s.changed
    FROM listed l JOIN stored s USING (order_id) WHERE l.changed > s.changed OR (s.changed IS NULL AND l.changed IS NOT NULL)
    UNION ALL
    SELECT order_id, 'unlisted', NULL, changed
    FROM stored WHERE order_id NOT IN (SELECT order_id FROM listed) AND day IN (SELECT slice_day FROM header_pages)
)
SELECT *, order_id IN (SELECT order_id FROM order_queue) AS queued FROM problems
