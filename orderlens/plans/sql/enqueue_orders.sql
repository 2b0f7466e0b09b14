-- Listed ids not yet in the backlog, as pending entries with no attempts.
WITH el AS (
    SELECT p.page_id, p.fetched_at, u.h, u.pos
    FROM header_pages p, LATERAL (SELECT unnest(p.list) AS h, generate_subscripts(p.list, 1) AS pos) u
), ranked AS (
    SELECT h, row_number() OVER (PARTITION BY h.orderId ORDER BY fetched_at DESC, page_id DESC, pos ASC) AS rn
    FROM el WHERE h.orderId IS NOT NULL
)
SELECT
    h.orderId AS order_id,
    h.sequence,
    h.status,
    CASE WHEN regexp_matches(h.creationDate, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:?\d{2})$')
         THEN date_trunc('millisecond', timezone('UTC', try_cast(h.creationDate AS TIMESTAMPTZ))) END AS creation_ts,
    CASE WHEN regexp_matches(h.lastChange, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:?\d{2})$')
         THEN date_trunc('millisecond', timezone('UTC', try_cast(h.lastChange AS TIMESTAMPTZ))) END AS last_change_ts,
    'pending' AS processing_status,
    0 AS attempts
FROM ranked
WHERE rn = 1 AND h.orderId NOT IN (SELECT order_id FROM order_queue WHERE order_id IS NOT NULL)
