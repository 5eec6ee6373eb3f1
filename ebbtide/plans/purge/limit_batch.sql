-- The first 1000 expired transaction log rows at 2026-06-30 03:00, oldest first, then by id.
SELECT transaction_id, creation_date FROM transaction_log WHERE creation_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 31 DAY
ORDER BY creation_date, transaction_id LIMIT 1000
