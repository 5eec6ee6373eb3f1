-- Live logins that already have an archive copy, each with the pass (1000 rows per pass,
-- ordered by every column) that deletes it.
WITH m AS (SELECT * FROM logins WHERE login_id IN (SELECT login_id FROM login_archive)),
p AS (
    SELECT *, row_number() OVER (
        ORDER BY login_id NULLS FIRST, customer_id NULLS FIRST, contract_identity NULLS FIRST,
                 contract_type_id NULLS FIRST, key_access_value NULLS FIRST, key_access_type_id NULLS FIRST,
                 ext_system_id NULLS FIRST, login_date NULLS FIRST, logout_date NULLS FIRST,
                 provider_id NULLS FIRST, login_type_id NULLS FIRST, api_key NULLS FIRST) AS pos
    FROM m
)
SELECT login_id, customer_id, contract_identity, contract_type_id, key_access_value, key_access_type_id,
       ext_system_id, login_date, logout_date, provider_id, login_type_id, api_key,
       CAST(ceil(pos / 1000.0) AS INTEGER) AS pass
FROM p
