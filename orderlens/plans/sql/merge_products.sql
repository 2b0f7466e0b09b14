-- Stored products merged with the newest occurrence of each product in valid landings.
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
), occ AS (
    SELECT v.version_ts, v.fetched_at, v.landing_id, u.i AS pos, u.it
    FROM valid v, LATERAL (SELECT unnest(json_extract(v.doc, '$.items[*]')) AS it,
                                  generate_subscripts(json_extract(v.doc, '$.items[*]'), 1) AS i) u
)
, batch AS (
SELECT NULLIF(it->>'$.productId', '') AS product_id,
       NULLIF(it->>'$.name', '') AS name,
       NULLIF(it->>'$.brandName', '') AS brand
FROM occ
WHERE NULLIF(it->>'$.productId', '') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY NULLIF(it->>'$.productId', '')
                           ORDER BY version_ts DESC NULLS LAST, fetched_at DESC, landing_id DESC, pos DESC) = 1
)
SELECT coalesce(b.product_id, s.product_id) AS product_id,
       CASE WHEN b.product_id IS NOT NULL THEN b.name ELSE s.name END AS name,
       CASE WHEN b.product_id IS NOT NULL THEN b.brand ELSE s.brand END AS brand,
       b.product_id IS NOT NULL AS from_batch
FROM catalog_products s FULL OUTER JOIN batch b ON s.product_id = b.product_id
