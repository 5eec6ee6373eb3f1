-- Rows one bounded error-driven purge pass removes per table at 2026-06-30 03:00: the first 1000
-- errors a year old or more by time and key, then every row of their keys.
WITH b AS (
    SELECT notification_key FROM notification_errors
    WHERE error_time <= TIMESTAMP '2026-06-30 03:00:00' - INTERVAL 1 YEAR AND notification_key IS NOT NULL
    ORDER BY error_time, notification_key LIMIT 1000
)
SELECT 'notification_details' AS table_name, CAST(count(*) AS BIGINT) AS rows_removed
FROM notification_details WHERE notification_key IN (SELECT notification_key FROM b)
UNION ALL
SELECT 'notification_errors', CAST(count(*) AS BIGINT)
FROM notification_errors WHERE notification_key IN (SELECT notification_key FROM b)
UNION ALL
SELECT 'notification_requests', CAST(count(*) AS BIGINT)
FROM notification_requests WHERE notification_key IN (SELECT notification_key FROM b)
