-- Customers with a masked relay email and the address embedded before the first hyphen.
SELECT customer_id, email AS masked_email,
       CASE WHEN regexp_matches(lower(email), '^[^\s\-]+@[^\s\-]+-.+\.ct\.maskrelay\.example$')
            THEN split_part(email, '-', 1) END AS candidate_email
FROM shoppers
WHERE suffix(email, '.ct.maskrelay.example')
