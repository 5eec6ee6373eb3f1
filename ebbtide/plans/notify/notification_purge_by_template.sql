-- Detail rows per template that the two notification purges of 2026-06-30 03:00 remove, and those that go with their key only.
WITH marked AS (
    SELECT notification_key, template_name,
           coalesce(last_updated <= TIMESTAMP '2026-06-30 03:00:00' - INTERVAL 9 MONTH AND template_name <> 'WinnerNotification', FALSE) AS due
    FROM notification_details WHERE notification_key IS NOT NULL
),
stale AS (
    SELECT DISTINCT notification_key FROM marked
    WHERE due AND notification_key NOT IN (SELECT notification_key FROM notification_errors)
),
failed AS (
    SELECT DISTINCT notification_key FROM notification_errors
    WHERE notification_key IS NOT NULL AND error_time <= TIMESTAMP '2026-06-30 03:00:00' - INTERVAL 1 YEAR
)
SELECT 'purge_notifications' AS purge, template_name, coalesce(template_name = 'WinnerNotification', FALSE) AS protected,
       CAST(count(*) AS BIGINT) AS rows_removed, CAST(sum(CASE WHEN due THEN 0 ELSE 1 END) AS BIGINT) AS rows_carried
FROM marked WHERE notification_key IN (SELECT notification_key FROM stale) GROUP BY template_name
UNION ALL
SELECT 'purge_notification_errors', template_name, coalesce(template_name = 'WinnerNotification', FALSE),
       CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT)
FROM marked WHERE notification_key IN (SELECT notification_key FROM failed) GROUP BY template_name
