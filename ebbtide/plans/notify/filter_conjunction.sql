-- Details last updated nine months before 2026-06-30 03:00 or earlier with an unprotected template.
SELECT * FROM notification_details WHERE last_updated <= TIMESTAMP '2026-06-30 03:00:00' - INTERVAL 9 MONTH AND template_name NOT IN ('WinnerNotification')
