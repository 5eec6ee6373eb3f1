-- Requests that have at least one error row.
SELECT * FROM notification_requests WHERE notification_key IN (SELECT notification_key FROM notification_errors)
