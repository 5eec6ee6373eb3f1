-- Surviving logins of the archive job at 2026-06-30 03:00 (the same whether or not an earlier
-- run stopped after its archive append): logins minus selected rows minus ids archived today.
WITH ranked AS (
    SELECT l.*, CASE WHEN customer_id IS NOT NULL THEN row_number() OVER (PARTITION BY customer_id ORDER BY login_date DESC NULLS FIRST, login_id DESC) END AS rn
    FROM logins l
),
selected AS (
    SELECT * FROM ranked
    WHERE (customer_id IS NOT NULL AND customer_id < 7000000000 AND rn > 1)
       OR login_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 1 YEAR
)
SELECT login_id, customer_id, contract_identity, contract_type_id, key_access_value, key_access_type_id, ext_system_id, login_date, logout_date, provider_id, login_type_id, api_key FROM logins
WHERE login_id NOT IN (SELECT login_id FROM selected)
  AND login_id NOT IN (SELECT login_id FROM login_archive WHERE archive_date = CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE))
