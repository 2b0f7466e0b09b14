-- Stored orders merged with each order's newest valid document unless the stored version is strictly newer.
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
, buyer AS (
    SELECT order_id, json_type(doc, '$.clientProfileData') = 'OBJECT' AS has_profile,
           NULLIF(doc->>'$.clientProfileData.userProfileId', '') AS profile_id,
           NULLIF(doc->>'$.clientProfileData.email', '') AS email,
           CASE WHEN json_type(doc, '$.clientProfileData.isCorporate') = 'BOOLEAN'
                THEN (doc->>'$.clientProfileData.isCorporate')::BOOLEAN END AS corporate
    FROM latest
), owners AS (
    SELECT email, min(customer_id) AS owner FROM shoppers WHERE email IS NOT NULL GROUP BY email
)
, batch AS (
    SELECT b.order_id,
           NULLIF(l.doc->>'$.status', '') AS status,
           l.version_ts AS last_change_ts,
           CASE WHEN NOT coalesce(b.has_profile, false) THEN NULL
                WHEN b.profile_id IS NOT NULL THEN 'u:' || b.profile_id
                WHEN b.email IS NOT NULL THEN coalesce(o.owner, 'e:' || b.email)
                ELSE 'o:' || b.order_id END AS customer_id
    FROM buyer b JOIN latest l USING (order_id) LEFT JOIN owners o ON b.email = o.email
), joined AS (
    SELECT s.order_id AS s_id, s.status AS s_status, s.last_change_ts AS s_version, s.customer_id AS s_customer,
           b.order_id AS b_id, b.status AS b_status, b.last_change_ts AS b_version, b.customer_id AS b_customer,
           b.order_id IS NOT NULL AND (s.order_id IS NULL OR s.last_change_ts IS NULL
               OR (b.last_change_ts IS NOT NULL AND b.last_change_ts >= s.last_change_ts)) AS wins
    FROM shop_orders s FULL OUTER JOIN batch b ON s.order_id = b.order_id
)
SELECT coalesce(s_id, b_id) AS order_id,
       CASE WHEN wins THEN b_status ELSE s_status END AS status,
       CASE WHEN wins THEN b_version ELSE s_version END AS last_change_ts,
       CASE WHEN wins THEN coalesce(b_customer, s_customer) ELSE s_customer END AS customer_id,
       wins AS from_batch
FROM joined
