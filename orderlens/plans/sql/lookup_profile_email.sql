-- The buyer's real email per valid landing: directory by user id, then by record id, else the document's.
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
)
, prof AS (
    SELECT landing_id, NULLIF(doc->>'$.clientProfileData.userProfileId', '') AS profile_id,
           NULLIF(doc->>'$.clientProfileData.email', '') AS doc_email
    FROM valid WHERE json_type(doc, '$.clientProfileData') = 'OBJECT'
), by_user AS (
    SELECT user_id, arg_min(email, id) AS email FROM profile_directory
    WHERE email IS NOT NULL AND email <> '' AND user_id IS NOT NULL GROUP BY user_id
), by_id AS (
    SELECT id, arg_min(email, id) AS email FROM profile_directory
    WHERE email IS NOT NULL AND email <> '' GROUP BY id
)
SELECT p.landing_id, p.profile_id,
       coalesce(u.email, i.email, p.doc_email) AS email,
       CASE WHEN u.email IS NOT NULL THEN 'user_id' WHEN i.email IS NOT NULL THEN 'id' ELSE 'document' END AS source
FROM prof p LEFT JOIN by_user u ON p.profile_id = u.user_id LEFT JOIN by_id i ON p.profile_id = i.id
