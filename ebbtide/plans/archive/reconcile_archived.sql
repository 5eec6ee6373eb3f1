-- Live logins whose id is in the login archive with today's archive date (2026-06-30).
SELECT login_id, customer_id, contract_identity, contract_type_id, key_access_value, key_access_type_id, ext_system_id, login_date, logout_date, provider_id, login_type_id, api_key FROM logins
WHERE login_id IN (SELECT login_id FROM login_archive WHERE archive_date = CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE))
