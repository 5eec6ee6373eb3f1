-- Rows due for each time-to-live purge at 2026-06-30 03:00, the oldest due time, and the batches
-- (1000 rows) and nights (200 batches) needed to clear them.
WITH due AS (
    SELECT 'login_archive' AS table_name, count(*) AS n, min(login_date) AS oldest FROM login_archive WHERE login_date <= CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 1 YEAR
    UNION ALL SELECT 'failed_login_archive', count(*), min(login_date) FROM failed_login_archive WHERE login_date <= CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 1 YEAR
    UNION ALL SELECT 'recovery_actions', count(*), min(creation_date) FROM recovery_actions WHERE status_id IN (1, 3, 6, 7) AND creation_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 31 DAY
    UNION ALL SELECT 'reservations', count(*), min(last_updated) FROM reservations WHERE reserve_status_id = 1 AND last_updated < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 3 MONTH
    UNION ALL SELECT 'invalid_reservations', count(*), min(last_updated) FROM invalid_reservations WHERE last_updated < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 3 MONTH
    UNION ALL SELECT 'tokens', count(*), min(lastupdate_date) FROM tokens WHERE status_id IN (1, 2, 3) AND lastupdate_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 3 MONTH
    UNION ALL SELECT 'transaction_log', count(*), min(creation_date) FROM transaction_log WHERE creation_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 31 DAY
)
SELECT table_name, CAST(n AS BIGINT) AS rows_due, oldest AS oldest_due,
       CAST(ceil(n / 1000.0) AS BIGINT) AS batches_needed, CAST(ceil(n / 200000.0) AS BIGINT) AS nights_needed
FROM due
