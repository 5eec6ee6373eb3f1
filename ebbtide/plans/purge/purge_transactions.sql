-- Transaction log rows created more than 31 days before 2026-06-30.
SELECT * FROM transaction_log WHERE creation_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 31 DAY
