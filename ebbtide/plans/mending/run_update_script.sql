-- Archived failed logins that had an IP address or device, without them.
SELECT login_id, customer_id, contract_identity, contract_type_id, key_access_value, key_access_type_id, ext_system_id,
       login_date, logout_date, CAST(NULL AS VARCHAR) AS ip_address, result, provider_id, login_type_id, api_key,
       CAST(NULL AS VARCHAR) AS device_id, archive_date
FROM failed_login_archive
WHERE ip_address IS NOT NULL OR device_id IS NOT NULL
