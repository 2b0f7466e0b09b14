-- One line per item of each order's newest valid document.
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
SELECT
    order_id,
    (i - 1)::INTEGER AS pos,
    coalesce(NULLIF(it->>'$.uniqueId', ''), NULLIF(it->>'$.id', ''), order_id || '-' || (i - 1)::VARCHAR) AS unique_item_id,
    NULLIF(it->>'$.skuId', '') AS sku_id,
    it->>'$.productId' AS product_id,
    coalesce(CASE WHEN json_type(it, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN (it->>'$.quantity')::INTEGER END, 0) AS quantity,
    CASE WHEN json_type(it, '$.price') IN ('BIGINT', 'UBIGINT') THEN (it->>'$.price')::BIGINT END AS price,
    CASE WHEN json_type(it, '$.sellingPrice') IN ('BIGINT', 'UBIGINT') THEN (it->>'$.sellingPrice')::BIGINT END AS selling_price,
    NULLIF(coalesce(list_sum(list_transform(json_extract(it, '$.priceTags[*]'),
        lambda t: CASE WHEN json_type(t, '$.value') IN ('BIGINT', 'UBIGINT') THEN (t->>'$.value')::BIGINT END)), 0), 0)::BIGINT AS total_discount,
    coalesce(CASE WHEN json_type(it, '$.isGift') = 'BOOLEAN' THEN (it->>'$.isGift')::BOOLEAN END, false) AS is_gift
FROM latest, LATERAL (SELECT unnest(json_extract(doc, '$.items[*]')) AS it,
                             generate_subscripts(json_extract(doc, '$.items[*]'), 1) AS i)
