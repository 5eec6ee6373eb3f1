-- Customers with more than five failed logins.
SELECT customer_id, CAST(count(*) AS BIGINT) AS row_count FROM failed_logins WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 5
