-- One row per payment of each transaction of each order's newest valid document.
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
, tx AS (
    SELECT order_id, t, ti
    FROM latest, LATERAL (SELECT unnest(json_extract(doc, '$.paymentData.transactions[*]')) AS t,
                                 generate_subscripts(json_extract(doc, '$.paymentData.transactions[*]'), 1) AS ti)
)
SELECT
    order_id,
    (ti - 1)::INTEGER AS transaction_pos,
    (pi - 1)::INTEGER AS pos,
    NULLIF(p->>'$.group', '') AS payment_group,
    NULLIF(p->>'$.paymentSystemName', '') AS payment_name,
    CASE WHEN json_type(p, '$.installments') IN ('BIGINT', 'UBIGINT') THEN (p->>'$.installments')::INTEGER END AS installments,
    CASE WHEN json_type(p, '$.value') IN ('BIGINT', 'UBIGINT') THEN (p->>'$.value')::BIGINT END AS value,
    NULLIF(p->>'$.acquirer', '') AS gateway,
    NULLIF(p->>'$.firstDigits', '') AS card_bin,
    NULLIF(p->>'$.lastDigits', '') AS card_last4
FROM tx, LATERAL (SELECT unnest(json_extract(t, '$.payments[*]')) AS p,
                         generate_subscripts(json_extract(t, '$.payments[*]'), 1) AS pi)
