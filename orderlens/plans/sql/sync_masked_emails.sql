-- Outcome per masked profile customer when its email is replaced by the directory's real address.
WITH by_user AS (
    SELECT user_id, arg_min(email, id) AS email FROM profile_directory
    WHERE email IS NOT NULL AND email <> '' AND user_id IS NOT NULL GROUP BY user_id
), by_id AS (
    SELECT id, arg_min(email, id) AS email FROM profile_directory
    WHERE email IS NOT NULL AND email <> '' GROUP BY id
), candidates AS (
    SELECT s.customer_id, s.email, s.updated_at, coalesce(u.email, i.email) AS found
    FROM shoppers s LEFT JOIN by_user u ON u.user_id = s.profile_id LEFT JOIN by_id i ON i.id = s.profile_id
    WHERE s.profile_id IS NOT NULL AND suffix(s.email, '.ct.maskrelay.example')
), judged AS (
    SELECT c.*,
           c.found IS NULL OR lower(c.found) = lower(c.email) AS skipped,
           EXISTS (SELECT 1 FROM shoppers o WHERE o.email = c.found AND o.customer_id <> c.customer_id) AS taken
    FROM candidates c
), ranked AS (
    SELECT j.*,
           CASE WHEN NOT skipped AND NOT taken
                THEN row_number() OVER (PARTITION BY (CASE WHEN NOT skipped AND NOT taken THEN found END)
                                        ORDER BY updated_at DESC NULLS LAST, customer_id) END AS rn
    FROM judged j
)
SELECT customer_id,
       CASE WHEN skipped THEN 'skipped' WHEN taken OR rn > 1 THEN 'failed' ELSE 'updated' END AS outcome,
       CASE WHEN NOT skipped AND NOT taken AND rn = 1 THEN found END AS new_email
FROM ranked
