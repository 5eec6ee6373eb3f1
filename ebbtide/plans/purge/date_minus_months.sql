-- Per reservation, the date three calendar months before its last update.
SELECT reserve_id, CAST(CAST(last_updated AS DATE) - INTERVAL 3 MONTH AS DATE) AS minus_3m FROM reservations
