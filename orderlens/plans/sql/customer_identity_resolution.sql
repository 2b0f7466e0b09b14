-- Connected components of customers linked by normalized emails and directory emails; the smallest id names each.
WITH RECURSIVE norm AS (
    SELECT customer_id, profile_id,
           CASE WHEN suffix(e, '.ct.maskrelay.example')
                     AND regexp_matches(e, '^[^\s\-]+@[^\s\-]+-.+\.ct\.maskrelay\.example$')
                THEN split_part(e, '-', 1) ELSE e END AS email_key
    FROM (SELECT customer_id, profile_id, NULLIF(lower(trim(email)), '') AS e FROM shoppers)
), dir AS (
    SELECT id, user_id,
           CASE WHEN suffix(e, '.ct.maskrelay.example')
                     AND regexp_matches(e, '^[^\s\-]+@[^\s\-]+-.+\.ct\.maskrelay\.example$')
                THEN split_part(e, '-', 1) ELSE e END AS email_key
    FROM (SELECT id, user_id, NULLIF(lower(trim(email)), '') AS e FROM profile_directory)
), links AS (
    SELECT a.customer_id AS a, b.customer_id AS b
    FROM norm a JOIN norm b ON a.email_key = b.email_key AND a.customer_id <> b.customer_id
    UNION
    SELECT a.customer_id, b.customer_id
    FROM norm a JOIN dir d ON d.id = a.profile_id OR d.user_id = a.profile_id
         JOIN norm b ON b.email_key = d.email_key AND b.customer_id <> a.customer_id
), edges AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reach(a, b) AS (
    SELECT customer_id, customer_id FROM shoppers
    UNION
    SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b
), identity AS (
    SELECT a AS customer_id, min(b) AS identity_id FROM reach GROUP BY a
)
SELECT customer_id, identity_id, count(*) OVER (PARTITION BY identity_id)::BIGINT AS component_size
FROM identity
