-- Archive rows that equal a later one in every column but the archive date, per login and date.
SELECT 'login_archive' AS table_name, login_id, archive_date, CAST(count(*) AS BIGINT) AS rows_removed
FROM (
    SELECT login_id, archive_date, row_number() OVER (
        PARTITION BY login_id, customer_id, contract_identity, contract_type_id, key_access_value, key_access_type_id, ext_system_id, login_date, logout_date, ip_address, provider_id, login_type_id, api_key, device_id
        ORDER BY archive_date DESC
    ) AS copy
    FROM login_archive
) WHERE copy > 1 GROUP BY login_id, archive_date
UNION ALL
SELECT 'failed_login_archive' AS table_name, login_id, archive_date, CAST(count(*) AS BIGINT) AS rows_removed
FROM (
    SELECT login_id, archive_date, row_number() OVER (
        PARTITION BY login_id, customer_id, contract_identity, contract_type_id, key_access_value, key_access_type_id, ext_system_id, login_date, logout_date, ip_address, result, provider_id, login_type_id, api_key, device_id
        ORDER BY archive_date DESC
    ) AS copy
    FROM failed_login_archive
) WHERE copy > 1 GROUP BY login_id, archive_date
