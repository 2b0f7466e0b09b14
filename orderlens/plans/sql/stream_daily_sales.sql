-- Daily channel-1 orders and revenue, each order counted once at its newest valid landing (days in America/Sao_Paulo).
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
, tot AS (
    SELECT l.landing_id, e.id, e.value, e.idx
    FROM latest l, LATERAL (
        SELECT it->>'$.id' AS id, try_cast(it->>'$.value' AS BIGINT) AS value, i AS idx
        FROM (SELECT unnest(json_extract(l.doc, '$.totals[*]')) AS it,
                     generate_subscripts(json_extract(l.doc, '$.totals[*]'), 1) AS i)
        WHERE json_type(it, '$.value') IN ('BIGINT', 'UBIGINT')
    ) e
), last_totals AS (
    SELECT landing_id,
           arg_max(value, idx) FILTER (WHERE id = 'Items') AS items,
           arg_max(value, idx) FILTER (WHERE id = 'Shipping') AS shipping,
           arg_max(value, idx) FILTER (WHERE id = 'Discounts') AS discounts,
           arg_max(value, idx) FILTER (WHERE id = 'Tax') AS tax
    FROM tot GROUP BY landing_id
), parts AS (
    SELECT l.landing_id, l.doc,
           CASE WHEN regexp_matches(l.doc->>'$.creationDate', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:?\d{2})$')
                THEN date_trunc('millisecond', timezone('UTC', try_cast(l.doc->>'$.creationDate' AS TIMESTAMPTZ))) END AS creation_ts,
           CASE WHEN json_type(l.doc, '$.totalValue') IN ('BIGINT', 'UBIGINT') THEN try_cast(l.doc->>'$.totalValue' AS BIGINT) END AS total_field,
           CASE WHEN json_type(l.doc, '$.value') IN ('BIGINT', 'UBIGINT') THEN try_cast(l.doc->>'$.value' AS BIGINT) END AS value_field,
           coalesce(CASE WHEN json_type(l.doc, '$.itemsValue') IN ('BIGINT', 'UBIGINT') THEN try_cast(l.doc->>'$.itemsValue' AS BIGINT) END, lt.items) AS items_value,
           coalesce(CASE WHEN json_type(l.doc, '$.shippingValue') IN ('BIGINT', 'UBIGINT') THEN try_cast(l.doc->>'$.shippingValue' AS BIGINT) END, lt.shipping) AS shipping_value,
           coalesce(CASE WHEN json_type(l.doc, '$.discountsValue') IN ('BIGINT', 'UBIGINT') THEN try_cast(l.doc->>'$.discountsValue' AS BIGINT) END, lt.discounts) AS discounts_value,
           coalesce(CASE WHEN json_type(l.doc, '$.taxValue') IN ('BIGINT', 'UBIGINT') THEN try_cast(l.doc->>'$.taxValue' AS BIGINT) END, lt.tax) AS tax_value
    FROM latest l LEFT JOIN last_totals lt USING (landing_id)
), kept AS (
    SELECT CAST(timezone('America/Sao_Paulo', timezone('UTC', creation_ts)) AS DATE) AS day,
           coalesce(total_field, value_field,
                    CASE WHEN items_value IS NOT NULL OR shipping_value IS NOT NULL OR discounts_value IS NOT NULL OR tax_value IS NOT NULL
                         THEN coalesce(items_value, 0) + coalesce(shipping_value, 0) - coalesce(discounts_value, 0) + coalesce(tax_value, 0)
                    END) AS total
    FROM parts
    WHERE doc->>'$.salesChannel' = '1' AND creation_ts IS NOT NULL
)
SELECT day, count(*)::BIGINT AS orders, sum(total)::BIGINT AS revenue FROM kept GROUP BY day
