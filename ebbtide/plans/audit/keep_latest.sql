-- Failed logins beyond each customer's newest three, with their rank.
SELECT * FROM (SELECT login_id, customer_id, login_date, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY login_date DESC NULLS FIRST, login_id DESC) AS INTEGER) AS recency_rank FROM failed_logins WHERE customer_id IS NOT NULL) WHERE recency_rank > 3
