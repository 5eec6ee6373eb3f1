-- Per detail, its last update minus nine calendar months.
SELECT detail_id, last_updated - INTERVAL 9 MONTH AS minus_9m FROM notification_details
