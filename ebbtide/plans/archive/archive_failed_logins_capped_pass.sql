-- Live failed logins deleted by one capped archive pass at 2026-06-30 03:00: the 100 lowest over-quota
-- customers' 500 lowest surplus ids and the aged ones among the 500 lowest ids are archived once,
-- then the 1000 lowest live ids archived today are deleted.
WITH g AS (
    SELECT customer_id FROM failed_logins WHERE customer_id IS NOT NULL
    GROUP BY customer_id HAVING count(*) > 5 ORDER BY customer_id LIMIT 100
),
r AS (
    SELECT login_id, row_number() OVER (PARTITION BY customer_id ORDER BY login_date DESC NULLS FIRST, login_id DESC) AS rn
    FROM failed_logins WHERE customer_id IN (SELECT customer_id FROM g)
),
s AS (SELECT login_id FROM r WHERE rn > 5 ORDER BY login_id LIMIT 500),
h AS (SELECT login_id, login_date FROM failed_logins ORDER BY login_id LIMIT 500),
a AS (SELECT login_id FROM h WHERE login_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 1 YEAR),
chosen AS (SELECT login_id FROM s UNION SELECT login_id FROM a),
appended AS (SELECT login_id FROM chosen WHERE login_id NOT IN (SELECT login_id FROM failed_login_archive)),
today AS (
    SELECT login_id FROM failed_login_archive WHERE archive_date = CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE)
    UNION SELECT login_id FROM appended
),
doomed AS (
    SELECT login_id FROM failed_logins WHERE login_id IN (SELECT login_id FROM today) ORDER BY login_id LIMIT 1000
)
SELECT login_id, customer_id, contract_identity, contract_type_id, key_access_value, key_access_type_id, ext_system_id, login_date, logout_date, ip_address, result, provider_id, login_type_id, api_key, device_id FROM failed_logins WHERE login_id IN (SELECT login_id FROM doomed)
