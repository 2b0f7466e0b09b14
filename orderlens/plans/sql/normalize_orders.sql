-- The order fields of every valid landing, '' read as NULL.
WITH feed AS (
    SELECT landing_id, any_value(order_id) AS order_id, any_value(body) AS body
    FROM order_feed GROUP BY landing_id
), d AS (
    SELECT landing_id, order_id,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS doc
    FROM feed
), k AS (
    SELECT landing_id, order_id, doc, NULLIF(doc->>'$.orderId', '') AS doc_order_id,
           list_filter(list_transform(json_extract(doc, '$.items[*]'),
                       lambda it: coalesce(NULLIF(it->>'$.uniqueId', ''), NULLIF(it->>'$.id', ''))),
                       lambda x: x IS NOT NULL) AS item_keys
    FROM d
)
SELECT
    landing_id, order_id,
    NULLIF(doc->>'$.sequence', '') AS sequence,
    NULLIF(doc->>'$.status', '') AS status,
    coalesce(NULLIF(doc->>'$.status', '') IN ('invoiced', 'delivered'), false) AS is_completed,
    CASE WHEN regexp_matches(doc->>'$.creationDate', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:?\d{2})$')
         THEN date_trunc('millisecond', timezone('UTC', try_cast(doc->>'$.creationDate' AS TIMESTAMPTZ))) END AS creation_ts,
    CASE WHEN regexp_matches(doc->>'$.lastChange', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:?\d{2})$')
         THEN date_trunc('millisecond', timezone('UTC', try_cast(doc->>'$.lastChange' AS TIMESTAMPTZ))) END AS last_change_ts,
    NULLIF(doc->>'$.salesChannel', '') AS sales_channel,
    NULLIF(doc->>'$.marketingData.utmSource', '') AS utm_source,
    NULLIF(doc->>'$.marketingData.utmMedium', '') AS utm_medium,
    NULLIF(doc->>'$.marketingData.utmCampaign', '') AS utm_campaign,
    NULLIF(doc->>'$.marketingData.coupon', '') AS coupon,
    NULLIF(doc->>'$.currencyCode', '') AS currency
FROM k
WHERE doc IS NOT NULL AND doc_order_id = order_id AND len(list_distinct(item_keys)) = len(item_keys)
