-- Logins per service account (ids from 7000000000) per day.
SELECT customer_id, CAST(login_date AS DATE) AS login_day, CAST(count(*) AS BIGINT) AS logins
FROM logins WHERE customer_id >= 7000000000
GROUP BY customer_id, CAST(login_date AS DATE)
