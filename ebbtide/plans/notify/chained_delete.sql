-- Rows removed in each table when the detail-driven purge key set (2026-06-30 03:00) drives all deletes.
WITH k AS (
    SELECT DISTINCT notification_key FROM notification_details
    WHERE last_updated <= TIMESTAMP '2026-06-30 03:00:00' - INTERVAL 9 MONTH
      AND template_name NOT IN ('WinnerNotification')
      AND notification_key IS NOT NULL
      AND notification_key NOT IN (SELECT notification_key FROM notification_errors)
)
SELECT 'notification_details' AS table_name, CAST(count(*) AS BIGINT) AS rows_removed
FROM notification_details WHERE notification_key IN (SELECT notification_key FROM k)
UNION ALL
SELECT 'notification_errors', CAST(count(*) AS BIGINT)
FROM notification_errors WHERE notification_key IN (SELECT notification_key FROM k)
UNION ALL
SELECT 'notification_requests', CAST(count(*) AS BIGINT)
FROM notification_requests WHERE notification_key IN (SELECT notification_key FROM k)
