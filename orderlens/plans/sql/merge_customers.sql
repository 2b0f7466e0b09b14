-- Stored customers merged with the buyers of each order's newest valid document; clashing emails are withheld.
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
, keyed AS (
    SELECT CASE WHEN b.profile_id IS NOT NULL THEN 'u:' || b.profile_id
                WHEN b.email IS NOT NULL THEN coalesce(o.owner, 'e:' || b.email)
                ELSE 'o:' || b.order_id END AS customer_id,
           l.version_ts, l.fetched_at, l.landing_id,
           b.email,
           NULLIF(l.doc->>'$.clientProfileData.firstName', '') AS first_name,
           NULLIF(l.doc->>'$.clientProfileData.lastName', '') AS last_name,
           coalesce(b.corporate, false) AS is_corporate
    FROM buyer b JOIN latest l ON l.order_id = b.order_id LEFT JOIN owners o ON b.email = o.email
    WHERE coalesce(b.has_profile, false)
), batch AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY version_ts DESC NULLS LAST, fetched_at DESC, landing_id DESC) = 1
), merged AS (
    SELECT coalesce(b.customer_id, s.customer_id) AS customer_id,
           CASE WHEN b.customer_id IS NOT NULL THEN b.email ELSE s.email END AS email,
           CASE WHEN b.customer_id IS NOT NULL THEN b.first_name ELSE s.first_name END AS first_name,
           CASE WHEN b.customer_id IS NOT NULL THEN b.last_name ELSE s.last_name END AS last_name,
           CASE WHEN b.customer_id IS NOT NULL THEN b.is_corporate ELSE s.is_corporate END AS is_corporate,
           b.customer_id IS NOT NULL AS from_batch
    FROM shoppers s FULL OUTER JOIN batch b ON s.customer_id = b.customer_id
), ranked AS (
    SELECT m.*, row_number() OVER (PARTITION BY m.email ORDER BY (h.customer_id IS NOT NULL) DESC, m.customer_id) AS rn
    FROM merged m LEFT JOIN shoppers h ON h.customer_id = m.customer_id AND h.email = m.email
)
SELECT customer_id, CASE WHEN rn = 1 THEN email END AS email, first_name, last_name, is_corporate, from_batch
FROM ranked
