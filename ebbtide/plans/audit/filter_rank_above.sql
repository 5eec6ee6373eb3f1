-- Logins ranked after their customer's newest one, with the rank.
SELECT * FROM (SELECT login_id, customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY login_date DESC NULLS FIRST, login_id DESC) AS INTEGER) AS recency_rank FROM logins WHERE customer_id IS NOT NULL) WHERE recency_rank > 1
