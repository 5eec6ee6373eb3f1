-- Details whose key is NOT IN the error keys.
SELECT * FROM notification_details WHERE notification_key IS NOT NULL AND notification_key NOT IN (SELECT notification_key FROM notification_errors)
