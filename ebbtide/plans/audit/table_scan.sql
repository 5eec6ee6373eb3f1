-- Every notification detail row as stored.
SELECT * FROM notification_details
