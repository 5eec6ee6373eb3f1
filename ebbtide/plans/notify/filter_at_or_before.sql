-- Errors at or before one year before 2026-06-30 03:00:00.
SELECT * FROM notification_errors WHERE error_time <= TIMESTAMP '2026-06-30 03:00:00' - INTERVAL 1 YEAR
