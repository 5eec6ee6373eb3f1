-- The 500 logins with the lowest ids.
SELECT login_id, customer_id, login_date FROM logins ORDER BY login_id LIMIT 500
