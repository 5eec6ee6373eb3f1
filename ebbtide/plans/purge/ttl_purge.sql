-- SMS_MT transaction log rows created at or before 90 days before 2026-06-30 03:00:00.
SELECT * FROM transaction_log WHERE creation_date <= TIMESTAMP '2026-06-30 03:00:00' - INTERVAL 90 DAY AND transaction_type = 'SMS_MT'
