-- Listed orders a backfill load takes (as of 2027-01-01 UTC, 30 days, upper bound padded by a day).
WITH el AS (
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
)
SELECT order_id, creation_ts FROM headers
WHERE creation_ts >= coalesce((SELECT min(creation_ts) FROM shop_orders) - INTERVAL 30 DAY, TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 30 DAY)
  AND creation_ts < coalesce((SELECT min(creation_ts) FROM shop_orders) + INTERVAL 1 DAY, TIMESTAMP '2027-01-01 00:00:00' + INTERVAL 1 DAY)
  AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
