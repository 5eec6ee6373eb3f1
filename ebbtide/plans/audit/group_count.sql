-- Logins per customer, counting non-NULL ids (the NULL group counts 0).
SELECT customer_id, CAST(count(customer_id) AS BIGINT) AS login_count FROM logins GROUP BY customer_id
