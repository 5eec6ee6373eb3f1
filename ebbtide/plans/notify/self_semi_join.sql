-- All error rows of keys with an error at or before one year before 2026-06-30 03:00.
SELECT * FROM notification_errors WHERE notification_key IN (SELECT notification_key FROM notification_errors WHERE error_time <= TIMESTAMP '2026-06-30 03:00:00' - INTERVAL 1 YEAR)
