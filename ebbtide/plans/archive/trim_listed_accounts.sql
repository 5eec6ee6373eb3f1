-- Logins of the service accounts (ids from 7000000000) beyond each account's newest login.
WITH ranked AS (
    SELECT l.*, row_number() OVER (PARTITION BY customer_id ORDER BY login_date DESC NULLS FIRST, login_id DESC) AS rn
    FROM logins l
    WHERE customer_id >= 7000000000
)
SELECT login_id, customer_id, contract_identity, contract_type_id, key_access_value, key_access_type_id, ext_system_id, login_date, logout_date, provider_id, login_type_id, api_key FROM ranked WHERE rn > 1
