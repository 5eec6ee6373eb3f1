-- Requests removed by the error-driven notification purge at 2026-06-30 03:00, as one row.
WITH k AS (
    SELECT DISTINCT notification_key FROM notification_errors
    WHERE error_time <= TIMESTAMP '2026-06-30 03:00:00' - INTERVAL 1 YEAR AND notification_key IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS removed_requests FROM notification_requests
WHERE notification_key IN (SELECT notification_key FROM k)
