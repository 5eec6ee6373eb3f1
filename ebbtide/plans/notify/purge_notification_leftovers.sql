-- Notification rows old enough on 2026-06-30 03:00 that no purge reaches: requests without children, children without a key.
SELECT 'notification_requests' AS table_name, notification_key, CAST(NULL AS BIGINT) AS detail_id, requested_at AS row_time
FROM notification_requests r
WHERE requested_at <= TIMESTAMP '2026-06-30 03:00:00' - INTERVAL 9 MONTH
  AND NOT EXISTS (SELECT 1 FROM notification_details d WHERE d.notification_key = r.notification_key)
  AND NOT EXISTS (SELECT 1 FROM notification_errors e WHERE e.notification_key = r.notification_key)
UNION ALL
SELECT 'notification_details', notification_key, detail_id, last_updated
FROM notification_details
WHERE notification_key IS NULL AND template_name <> 'WinnerNotification'
  AND last_updated <= TIMESTAMP '2026-06-30 03:00:00' - INTERVAL 9 MONTH
UNION ALL
SELECT 'notification_errors', notification_key, CAST(NULL AS BIGINT), error_time
FROM notification_errors
WHERE notification_key IS NULL AND error_time <= TIMESTAMP '2026-06-30 03:00:00' - INTERVAL 1 YEAR
