-- Surplus and age sweeps of the login archive job at 2026-06-30 03:00 as a bag.
WITH ranked AS (
    SELECT l.*, CASE WHEN customer_id IS NOT NULL THEN row_number() OVER (PARTITION BY customer_id ORDER BY login_date DESC NULLS FIRST, login_id DESC) END AS rn
    FROM logins l
)
SELECT login_id, 'surplus' AS sweep FROM ranked WHERE customer_id < 7000000000 AND rn > 1
UNION ALL
SELECT login_id, 'aged' AS sweep FROM ranked WHERE login_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 1 YEAR
