-- Failed logins appended to their archive at 2026-06-30 03:00: beyond each customer's newest five,
-- or dated before one year ago, and not archived yet; every column kept plus the archive date.
WITH ranked AS (
    SELECT f.*, CASE WHEN customer_id IS NOT NULL THEN row_number() OVER (PARTITION BY customer_id ORDER BY login_date DESC NULLS FIRST, login_id DESC) END AS rn
    FROM failed_logins f
)
SELECT login_id, customer_id, contract_identity, contract_type_id, key_access_value, key_access_type_id, ext_system_id, login_date, logout_date, ip_address, result, provider_id, login_type_id, api_key, device_id, CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) AS archive_date
FROM ranked
WHERE ((customer_id IS NOT NULL AND rn > 5) OR login_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 1 YEAR)
  AND login_id NOT IN (SELECT login_id FROM failed_login_archive WHERE login_id IS NOT NULL)
