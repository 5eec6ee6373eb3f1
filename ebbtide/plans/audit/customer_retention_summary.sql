-- Per customer at 2026-06-30 03:00: logins, surplus and aged counts of the archive job, newest login.
WITH ranked AS (SELECT l.*, row_number() OVER (PARTITION BY customer_id ORDER BY login_date DESC NULLS FIRST, login_id DESC) AS rn FROM logins l WHERE customer_id IS NOT NULL)
SELECT customer_id, CAST(count(*) AS BIGINT) AS logins,
       CAST(count(*) FILTER (WHERE customer_id < 7000000000 AND rn > 1) AS BIGINT) AS surplus,
       CAST(count(*) FILTER (WHERE login_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 1 YEAR) AS BIGINT) AS aged,
       max(login_date) AS newest_login
FROM ranked GROUP BY customer_id
