-- Customers with a login before 2025-06-30, the oldest, their number, and the logins with an id below the lowest of them.
WITH numbered AS (
    SELECT customer_id, login_id, login_date, row_number() OVER (ORDER BY login_id) - 1 AS ahead FROM logins
)
SELECT customer_id, min(login_date) AS oldest_login_date,
       CAST(date_diff('day', CAST(min(login_date) AS DATE), DATE '2025-06-30') AS INTEGER) AS days_overdue,
       CAST(count(*) AS BIGINT) AS overdue_logins, CAST(min(ahead) AS BIGINT) AS logins_ahead
FROM numbered WHERE login_date < TIMESTAMP '2025-06-30 00:00:00'
GROUP BY customer_id
