-- Logins with NULL IP address and device columns added.
SELECT *, CAST(NULL AS VARCHAR) AS ip_address, CAST(NULL AS VARCHAR) AS device_id FROM logins
