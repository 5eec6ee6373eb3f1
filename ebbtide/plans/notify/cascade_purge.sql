-- Every row removed by a cascade driven from details last updated a year before 2026-06-30 03:00.
WITH k AS (
    SELECT DISTINCT notification_key FROM notification_details
    WHERE last_updated <= TIMESTAMP '2026-06-30 03:00:00' - INTERVAL 1 YEAR AND notification_key IS NOT NULL
)
SELECT 'notification_details' AS table_name, notification_key FROM notification_details WHERE notification_key IN (SELECT notification_key FROM k)
UNION ALL
SELECT 'notification_errors', notification_key FROM notification_errors WHERE notification_key IN (SELECT notification_key FROM k)
UNION ALL
SELECT 'notification_requests', notification_key FROM notification_requests WHERE notification_key IN (SELECT notification_key FROM k)
