-- Rows one bounded notification purge pass removes per table at 2026-06-30 03:00: the first 1000
-- eligible detail rows by last update and id, then every row of their keys.
WITH e AS (
    SELECT detail_id, notification_key, last_updated FROM notification_details
    WHERE last_updated <= TIMESTAMP '2026-06-30 03:00:00' - INTERVAL 9 MONTH
      AND template_name NOT IN ('WinnerNotification')
      AND notification_key IS NOT NULL
      AND notification_key NOT IN (SELECT notification_key FROM notification_errors)
),
b AS (SELECT notification_key FROM e ORDER BY last_updated, detail_id LIMIT 1000),
k AS (SELECT DISTINCT notification_key FROM b)
SELECT 'notification_details' AS table_name, CAST(count(*) AS BIGINT) AS rows_removed
FROM notification_details WHERE notification_key IN (SELECT notification_key FROM k)
UNION ALL
SELECT 'notification_errors', CAST(count(*) AS BIGINT)
FROM notification_errors WHERE notification_key IN (SELECT notification_key FROM k)
UNION ALL
SELECT 'notification_requests', CAST(count(*) AS BIGINT)
FROM notification_requests WHERE notification_key IN (SELECT notification_key FROM k)
