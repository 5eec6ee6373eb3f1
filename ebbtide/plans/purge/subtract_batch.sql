-- The login archive minus, as a bag, the first 1000 expired rows at 2026-06-30 03:00 ordered by
-- login date, login id, archive date and then the remaining columns.
WITH e AS (SELECT * FROM login_archive WHERE login_date <= CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 1 YEAR),
b AS (
    SELECT * FROM e
    ORDER BY login_date NULLS FIRST, login_id NULLS FIRST, archive_date NULLS FIRST, customer_id NULLS FIRST,
             contract_identity NULLS FIRST, contract_type_id NULLS FIRST, key_access_value NULLS FIRST,
             key_access_type_id NULLS FIRST, ext_system_id NULLS FIRST, logout_date NULLS FIRST,
             ip_address NULLS FIRST, provider_id NULLS FIRST, login_type_id NULLS FIRST, api_key NULLS FIRST,
             device_id NULLS FIRST
    LIMIT 1000
)
SELECT * FROM login_archive EXCEPT ALL SELECT * FROM b
