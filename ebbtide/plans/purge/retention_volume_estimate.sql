-- Rows each time-to-live purge would remove at 2026-06-30 03:00 (an exact count is a valid estimate).
WITH counts AS (
    SELECT 'login_archive' AS table_name, count(*) FILTER (WHERE login_date <= CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 1 YEAR) AS rows_removed, count(*) FILTER (WHERE NOT COALESCE(login_date <= CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 1 YEAR, false)) AS rows_kept FROM login_archive
    UNION ALL SELECT 'failed_login_archive', count(*) FILTER (WHERE login_date <= CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 1 YEAR), count(*) FILTER (WHERE NOT COALESCE(login_date <= CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 1 YEAR, false)) FROM failed_login_archive
    UNION ALL SELECT 'recovery_actions', count(*) FILTER (WHERE status_id IN (1, 3, 6, 7) AND creation_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 31 DAY), count(*) FILTER (WHERE NOT COALESCE(status_id IN (1, 3, 6, 7) AND creation_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 31 DAY, false)) FROM recovery_actions
    UNION ALL SELECT 'reservations', count(*) FILTER (WHERE reserve_status_id = 1 AND last_updated < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 3 MONTH), count(*) FILTER (WHERE NOT COALESCE(reserve_status_id = 1 AND last_updated < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 3 MONTH, false)) FROM reservations
    UNION ALL SELECT 'invalid_reservations', count(*) FILTER (WHERE last_updated < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 3 MONTH), count(*) FILTER (WHERE NOT COALESCE(last_updated < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 3 MONTH, false)) FROM invalid_reservations
    UNION ALL SELECT 'tokens', count(*) FILTER (WHERE status_id IN (1, 2, 3) AND lastupdate_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 3 MONTH), count(*) FILTER (WHERE NOT COALESCE(status_id IN (1, 2, 3) AND lastupdate_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 3 MONTH, false)) FROM tokens
    UNION ALL SELECT 'transaction_log', count(*) FILTER (WHERE creation_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 31 DAY), count(*) FILTER (WHERE NOT COALESCE(creation_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 31 DAY, false)) FROM transaction_log
)
SELECT table_name, CAST(rows_removed AS DOUBLE) AS estimated_rows FROM counts
