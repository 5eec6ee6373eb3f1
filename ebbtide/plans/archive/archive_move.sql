-- Generic archive move at 2026-06-30 03:00: logins beyond each customer's newest three, or dated
-- before two years ago, not archived yet; nobody exempt; IP and device NULL.
WITH ranked AS (
    SELECT l.*, CASE WHEN customer_id IS NOT NULL THEN row_number() OVER (PARTITION BY customer_id ORDER BY login_date DESC NULLS FIRST, login_id DESC) END AS rn
    FROM logins l
)
SELECT login_id, customer_id, contract_identity, contract_type_id, key_access_value, key_access_type_id,
       ext_system_id, login_date, logout_date, CAST(NULL AS VARCHAR) AS ip_address, provider_id, login_type_id,
       api_key, CAST(NULL AS VARCHAR) AS device_id, CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) AS archive_date
FROM ranked
WHERE ((customer_id IS NOT NULL AND rn > 3) OR login_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 2 YEAR)
  AND login_id NOT IN (SELECT login_id FROM login_archive WHERE login_id IS NOT NULL)
