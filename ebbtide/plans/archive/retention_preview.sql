-- Logins the archive job would select at 2026-06-30 03:00, with the reason flags.
WITH ranked AS (
    SELECT l.*, CASE WHEN customer_id IS NOT NULL THEN row_number() OVER (PARTITION BY customer_id ORDER BY login_date DESC NULLS FIRST, login_id DESC) END AS rn
    FROM logins l
),
flags AS (
    SELECT login_id, customer_id, login_date,
           COALESCE(customer_id IS NOT NULL AND customer_id < 7000000000 AND rn > 1, false) AS surplus,
           COALESCE(login_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 1 YEAR, false) AS aged
    FROM ranked
)
SELECT * FROM flags WHERE surplus OR aged
