-- Rows removed per table and key when notifications with an error a year before 2026-06-30 03:00
-- or earlier are purged.
WITH k AS (
    SELECT DISTINCT notification_key FROM notification_errors
    WHERE error_time <= TIMESTAMP '2026-06-30 03:00:00' - INTERVAL 1 YEAR AND notification_key IS NOT NULL
)
SELECT 'notification_details' AS table_name, notification_key, CAST(count(*) AS BIGINT) AS rows_removed
FROM notification_details WHERE notification_key IN (SELECT notification_key FROM k) GROUP BY notification_key
UNION ALL
SELECT 'notification_errors', notification_key, CAST(count(*) AS BIGINT)
FROM notification_errors WHERE notification_key IN (SELECT notification_key FROM k) GROUP BY notification_key
UNION ALL
SELECT 'notification_requests', notification_key, CAST(count(*) AS BIGINT)
FROM notification_requests WHERE notification_key IN (SELECT notification_key FROM k) GROUP BY notification_key
