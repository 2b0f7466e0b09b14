-- Customers without an order since 2026, with the orders, directory records and documents found of each.
WITH gone AS (
    SELECT s.customer_id, s.profile_id, s.email, count(*) AS orders
    FROM shoppers s JOIN shop_orders o USING (customer_id)
    GROUP BY ALL HAVING max(o.creation_ts) < TIMESTAMP '2026-01-01'
), bodies AS (
    SELECT 'original' AS kind, order_id AS id, body FROM order_originals
    UNION ALL
    SELECT DISTINCT 'landing', landing_id::VARCHAR, body FROM order_feed
), clients AS (
    SELECT kind, id, body::JSON->>'$.clientProfileData.userProfileId' AS profile, body::JSON->>'$.clientProfileData.email' AS email
    FROM bodies WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), found AS (
    SELECT customer_id, kind, id FROM gone JOIN clients ON profile = profile_id
    UNION
    SELECT customer_id, kind, id FROM gone JOIN clients c ON c.email = gone.email
), documents AS (
    SELECT customer_id, count(*) AS n FROM found GROUP BY 1
), hits AS (
    SELECT customer_id, d.id FROM gone JOIN profile_directory d ON d.id = profile_id
    UNION
    SELECT customer_id, d.id FROM gone JOIN profile_directory d ON d.user_id = profile_id
), records AS (
    SELECT customer_id, count(*) AS n FROM hits GROUP BY 1
)
SELECT s.customer_id, g.customer_id IS NOT NULL AS erased, coalesce(g.orders, 0) AS orders,
       coalesce(r.n, 0) AS directory_records, coalesce(d.n, 0) AS documents
FROM shoppers s LEFT JOIN gone g USING (customer_id) LEFT JOIN records r USING (customer_id) LEFT JOIN documents d USING (customer_id)
