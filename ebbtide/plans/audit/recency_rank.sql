-- Each customer's logins numbered newest first; NULL customers get a NULL rank.
SELECT login_id, customer_id, CAST(CASE WHEN customer_id IS NOT NULL THEN row_number() OVER (PARTITION BY customer_id ORDER BY login_date DESC NULLS FIRST, login_id DESC) END AS INTEGER) AS recency_rank FROM logins
