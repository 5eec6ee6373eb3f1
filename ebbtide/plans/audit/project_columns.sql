-- Failed logins in the archive's column order.
SELECT login_id, customer_id, contract_identity, contract_type_id, key_access_value, key_access_type_id, ext_system_id, login_date, logout_date, ip_address, result, provider_id, login_type_id, api_key, device_id FROM failed_logins
