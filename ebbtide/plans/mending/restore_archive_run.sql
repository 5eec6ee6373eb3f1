-- Logins archived on 2026-06-30 in one version only and no longer live.
WITH versions AS (
    SELECT DISTINCT login_id, customer_id, contract_identity, contract_type_id, key_access_value, key_access_type_id,
           ext_system_id, login_date, logout_date, provider_id, login_type_id, api_key
    FROM login_archive WHERE archive_date = DATE '2026-06-30'
)
SELECT * FROM versions
WHERE login_id IN (SELECT login_id FROM versions GROUP BY login_id HAVING count(*) = 1)
  AND login_id NOT IN (SELECT login_id FROM logins)
