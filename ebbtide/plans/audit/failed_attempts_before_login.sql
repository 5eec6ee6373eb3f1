-- Successful logins with the failed attempts between the customer's login before and this one.
WITH success AS (
    SELECT login_id, customer_id, login_date FROM logins WHERE customer_id IS NOT NULL AND login_date IS NOT NULL
    UNION
    SELECT login_id, customer_id, login_date FROM login_archive WHERE customer_id IS NOT NULL AND login_date IS NOT NULL
),
failure AS (
    SELECT login_id, customer_id, login_date, ip_address FROM failed_logins WHERE customer_id IS NOT NULL AND login_date IS NOT NULL
    UNION
    SELECT login_id, customer_id, login_date, ip_address FROM failed_login_archive WHERE customer_id IS NOT NULL AND login_date IS NOT NULL
),
times AS (SELECT DISTINCT customer_id, login_date FROM success),
spans AS (
    SELECT customer_id, login_date, lag(login_date) OVER (PARTITION BY customer_id ORDER BY login_date) AS before FROM times
),
counts AS (
    SELECT s.customer_id, s.login_date, CAST(count(DISTINCT f.login_id) AS BIGINT) AS failed_attempts,
           CAST(count(DISTINCT f.ip_address) AS BIGINT) AS ip_addresses, min(f.login_date) AS first_failure
    FROM spans s JOIN failure f
      ON f.customer_id = s.customer_id AND f.login_date <= s.login_date AND (s.before IS NULL OR f.login_date > s.before)
    GROUP BY s.customer_id, s.login_date
)
SELECT s.login_id, s.customer_id, s.login_date, c.failed_attempts, c.ip_addresses, c.first_failure
FROM success s JOIN counts c ON c.customer_id = s.customer_id AND c.login_date = s.login_date
