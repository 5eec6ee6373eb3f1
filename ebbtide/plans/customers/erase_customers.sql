-- Rows held on the service accounts, per table and customer. Children count for the customer of their parent.
SELECT 'logins' AS table_name, customer_id, CAST(count(*) AS BIGINT) AS rows_removed FROM logins WHERE customer_id >= 7000000000 GROUP BY customer_id
UNION ALL
SELECT 'login_archive' AS table_name, customer_id, CAST(count(*) AS BIGINT) AS rows_removed FROM login_archive WHERE customer_id >= 7000000000 GROUP BY customer_id
UNION ALL
SELECT 'failed_logins' AS table_name, customer_id, CAST(count(*) AS BIGINT) AS rows_removed FROM failed_logins WHERE customer_id >= 7000000000 GROUP BY customer_id
UNION ALL
SELECT 'failed_login_archive' AS table_name, customer_id, CAST(count(*) AS BIGINT) AS rows_removed FROM failed_login_archive WHERE customer_id >= 7000000000 GROUP BY customer_id
UNION ALL
SELECT 'recovery_actions' AS table_name, customer_id, CAST(count(*) AS BIGINT) AS rows_removed FROM recovery_actions WHERE customer_id >= 7000000000 GROUP BY customer_id
UNION ALL
SELECT 'reservations' AS table_name, customer_id, CAST(count(*) AS BIGINT) AS rows_removed FROM reservations WHERE customer_id >= 7000000000 GROUP BY customer_id
UNION ALL
SELECT 'tokens' AS table_name, customer_id, CAST(count(*) AS BIGINT) AS rows_removed FROM tokens WHERE customer_id >= 7000000000 GROUP BY customer_id
UNION ALL
SELECT 'transaction_log' AS table_name, customer_id, CAST(count(*) AS BIGINT) AS rows_removed FROM transaction_log WHERE customer_id >= 7000000000 GROUP BY customer_id
UNION ALL
SELECT 'notification_requests' AS table_name, customer_id, CAST(count(*) AS BIGINT) AS rows_removed FROM notification_requests WHERE customer_id >= 7000000000 GROUP BY customer_id
UNION ALL
SELECT 'notification_details', p.customer_id, CAST(count(*) AS BIGINT) FROM notification_details c JOIN notification_requests p ON c.notification_key = p.notification_key WHERE p.customer_id >= 7000000000 GROUP BY p.customer_id
UNION ALL
SELECT 'notification_errors', p.customer_id, CAST(count(*) AS BIGINT) FROM notification_errors c JOIN notification_requests p ON c.notification_key = p.notification_key WHERE p.customer_id >= 7000000000 GROUP BY p.customer_id
UNION ALL
SELECT 'invalid_reservations', p.customer_id, CAST(count(*) AS BIGINT) FROM invalid_reservations c JOIN reservations p ON c.reserve_id = p.reserve_id WHERE p.customer_id >= 7000000000 GROUP BY p.customer_id
