-- Detail rows deleted by the error-driven notification purge at 2026-06-30 03:00.
WITH k AS (
    SELECT DISTINCT notification_key FROM notification_errors
    WHERE error_time <= TIMESTAMP '2026-06-30 03:00:00' - INTERVAL 1 YEAR AND notification_key IS NOT NULL
)
SELECT detail_id, notification_key, template_name, last_updated FROM notification_details
WHERE notification_key IN (SELECT notification_key FROM k)
