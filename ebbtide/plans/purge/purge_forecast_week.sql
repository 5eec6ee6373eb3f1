-- Rows each time-to-live purge removes on each of the seven nightly runs from 2026-06-30 03:00:
-- everything due on the first night, then the rows newly due each following night.
SELECT table_name, CAST(night AS INTEGER) AS night, CAST(run_date AS DATE) AS run_date, CAST(rows_due AS BIGINT) AS rows_due FROM (
SELECT 'login_archive' AS table_name, 1 AS night, DATE '2026-06-30' + INTERVAL 0 DAY AS run_date, count(*) FILTER (WHERE COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 0 DAY - INTERVAL 1 YEAR, false)) AS rows_due FROM login_archive
UNION ALL
SELECT 'login_archive' AS table_name, 2 AS night, DATE '2026-06-30' + INTERVAL 1 DAY AS run_date, count(*) FILTER (WHERE COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 1 DAY - INTERVAL 1 YEAR, false) AND NOT COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 0 DAY - INTERVAL 1 YEAR, false)) AS rows_due FROM login_archive
UNION ALL
SELECT 'login_archive' AS table_name, 3 AS night, DATE '2026-06-30' + INTERVAL 2 DAY AS run_date, count(*) FILTER (WHERE COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 2 DAY - INTERVAL 1 YEAR, false) AND NOT COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 1 DAY - INTERVAL 1 YEAR, false)) AS rows_due FROM login_archive
UNION ALL
SELECT 'login_archive' AS table_name, 4 AS night, DATE '2026-06-30' + INTERVAL 3 DAY AS run_date, count(*) FILTER (WHERE COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 3 DAY - INTERVAL 1 YEAR, false) AND NOT COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 2 DAY - INTERVAL 1 YEAR, false)) AS rows_due FROM login_archive
UNION ALL
SELECT 'login_archive' AS table_name, 5 AS night, DATE '2026-06-30' + INTERVAL 4 DAY AS run_date, count(*) FILTER (WHERE COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 4 DAY - INTERVAL 1 YEAR, false) AND NOT COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 3 DAY - INTERVAL 1 YEAR, false)) AS rows_due FROM login_archive
UNION ALL
SELECT 'login_archive' AS table_name, 6 AS night, DATE '2026-06-30' + INTERVAL 5 DAY AS run_date, count(*) FILTER (WHERE COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 5 DAY - INTERVAL 1 YEAR, false) AND NOT COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 4 DAY - INTERVAL 1 YEAR, false)) AS rows_due FROM login_archive
UNION ALL
SELECT 'login_archive' AS table_name, 7 AS night, DATE '2026-06-30' + INTERVAL 6 DAY AS run_date, count(*) FILTER (WHERE COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 6 DAY - INTERVAL 1 YEAR, false) AND NOT COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 5 DAY - INTERVAL 1 YEAR, false)) AS rows_due FROM login_archive
UNION ALL
SELECT 'failed_login_archive' AS table_name, 1 AS night, DATE '2026-06-30' + INTERVAL 0 DAY AS run_date, count(*) FILTER (WHERE COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 0 DAY - INTERVAL 1 YEAR, false)) AS rows_due FROM failed_login_archive
UNION ALL
SELECT 'failed_login_archive' AS table_name, 2 AS night, DATE '2026-06-30' + INTERVAL 1 DAY AS run_date, count(*) FILTER (WHERE COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 1 DAY - INTERVAL 1 YEAR, false) AND NOT COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 0 DAY - INTERVAL 1 YEAR, false)) AS rows_due FROM failed_login_archive
UNION ALL
SELECT 'failed_login_archive' AS table_name, 3 AS night, DATE '2026-06-30' + INTERVAL 2 DAY AS run_date, count(*) FILTER (WHERE COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 2 DAY - INTERVAL 1 YEAR, false) AND NOT COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 1 DAY - INTERVAL 1 YEAR, false)) AS rows_due FROM failed_login_archive
UNION ALL
SELECT 'failed_login_archive' AS table_name, 4 AS night, DATE '2026-06-30' + INTERVAL 3 DAY AS run_date, count(*) FILTER (WHERE COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 3 DAY - INTERVAL 1 YEAR, false) AND NOT COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 2 DAY - INTERVAL 1 YEAR, false)) AS rows_due FROM failed_login_archive
UNION ALL
SELECT 'failed_login_archive' AS table_name, 5 AS night, DATE '2026-06-30' + INTERVAL 4 DAY AS run_date, count(*) FILTER (WHERE COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 4 DAY - INTERVAL 1 YEAR, false) AND NOT COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 3 DAY - INTERVAL 1 YEAR, false)) AS rows_due FROM failed_login_archive
UNION ALL
SELECT 'failed_login_archive' AS table_name, 6 AS night, DATE '2026-06-30' + INTERVAL 5 DAY AS run_date, count(*) FILTER (WHERE COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 5 DAY - INTERVAL 1 YEAR, false) AND NOT COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 4 DAY - INTERVAL 1 YEAR, false)) AS rows_due FROM failed_login_archive
UNION ALL
SELECT 'failed_login_archive' AS table_name, 7 AS night, DATE '2026-06-30' + INTERVAL 6 DAY AS run_date, count(*) FILTER (WHERE COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 6 DAY - INTERVAL 1 YEAR, false) AND NOT COALESCE(login_date <= DATE '2026-06-30' + INTERVAL 5 DAY - INTERVAL 1 YEAR, false)) AS rows_due FROM failed_login_archive
UNION ALL
SELECT 'recovery_actions' AS table_name, 1 AS night, DATE '2026-06-30' + INTERVAL 0 DAY AS run_date, count(*) FILTER (WHERE COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 0 DAY - INTERVAL 31 DAY AND status_id IN (1, 3, 6, 7), false)) AS rows_due FROM recovery_actions
UNION ALL
SELECT 'recovery_actions' AS table_name, 2 AS night, DATE '2026-06-30' + INTERVAL 1 DAY AS run_date, count(*) FILTER (WHERE COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 1 DAY - INTERVAL 31 DAY AND status_id IN (1, 3, 6, 7), false) AND NOT COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 0 DAY - INTERVAL 31 DAY AND status_id IN (1, 3, 6, 7), false)) AS rows_due FROM recovery_actions
UNION ALL
SELECT 'recovery_actions' AS table_name, 3 AS night, DATE '2026-06-30' + INTERVAL 2 DAY AS run_date, count(*) FILTER (WHERE COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 2 DAY - INTERVAL 31 DAY AND status_id IN (1, 3, 6, 7), false) AND NOT COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 1 DAY - INTERVAL 31 DAY AND status_id IN (1, 3, 6, 7), false)) AS rows_due FROM recovery_actions
UNION ALL
SELECT 'recovery_actions' AS table_name, 4 AS night, DATE '2026-06-30' + INTERVAL 3 DAY AS run_date, count(*) FILTER (WHERE COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 3 DAY - INTERVAL 31 DAY AND status_id IN (1, 3, 6, 7), false) AND NOT COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 2 DAY - INTERVAL 31 DAY AND status_id IN (1, 3, 6, 7), false)) AS rows_due FROM recovery_actions
UNION ALL
SELECT 'recovery_actions' AS table_name, 5 AS night, DATE '2026-06-30' + INTERVAL 4 DAY AS run_date, count(*) FILTER (WHERE COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 4 DAY - INTERVAL 31 DAY AND status_id IN (1, 3, 6, 7), false) AND NOT COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 3 DAY - INTERVAL 31 DAY AND status_id IN (1, 3, 6, 7), false)) AS rows_due FROM recovery_actions
UNION ALL
SELECT 'recovery_actions' AS table_name, 6 AS night, DATE '2026-06-30' + INTERVAL 5 DAY AS run_date, count(*) FILTER (WHERE COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 5 DAY - INTERVAL 31 DAY AND status_id IN (1, 3, 6, 7), false) AND NOT COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 4 DAY - INTERVAL 31 DAY AND status_id IN (1, 3, 6, 7), false)) AS rows_due FROM recovery_actions
UNION ALL
SELECT 'recovery_actions' AS table_name, 7 AS night, DATE '2026-06-30' + INTERVAL 6 DAY AS run_date, count(*) FILTER (WHERE COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 6 DAY - INTERVAL 31 DAY AND status_id IN (1, 3, 6, 7), false) AND NOT COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 5 DAY - INTERVAL 31 DAY AND status_id IN (1, 3, 6, 7), false)) AS rows_due FROM recovery_actions
UNION ALL
SELECT 'reservations' AS table_name, 1 AS night, DATE '2026-06-30' + INTERVAL 0 DAY AS run_date, count(*) FILTER (WHERE COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 0 DAY - INTERVAL 3 MONTH AND reserve_status_id = 1, false)) AS rows_due FROM reservations
UNION ALL
SELECT 'reservations' AS table_name, 2 AS night, DATE '2026-06-30' + INTERVAL 1 DAY AS run_date, count(*) FILTER (WHERE COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 1 DAY - INTERVAL 3 MONTH AND reserve_status_id = 1, false) AND NOT COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 0 DAY - INTERVAL 3 MONTH AND reserve_status_id = 1, false)) AS rows_due FROM reservations
UNION ALL
SELECT 'reservations' AS table_name, 3 AS night, DATE '2026-06-30' + INTERVAL 2 DAY AS run_date, count(*) FILTER (WHERE COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 2 DAY - INTERVAL 3 MONTH AND reserve_status_id = 1, false) AND NOT COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 1 DAY - INTERVAL 3 MONTH AND reserve_status_id = 1, false)) AS rows_due FROM reservations
UNION ALL
SELECT 'reservations' AS table_name, 4 AS night, DATE '2026-06-30' + INTERVAL 3 DAY AS run_date, count(*) FILTER (WHERE COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 3 DAY - INTERVAL 3 MONTH AND reserve_status_id = 1, false) AND NOT COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 2 DAY - INTERVAL 3 MONTH AND reserve_status_id = 1, false)) AS rows_due FROM reservations
UNION ALL
SELECT 'reservations' AS table_name, 5 AS night, DATE '2026-06-30' + INTERVAL 4 DAY AS run_date, count(*) FILTER (WHERE COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 4 DAY - INTERVAL 3 MONTH AND reserve_status_id = 1, false) AND NOT COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 3 DAY - INTERVAL 3 MONTH AND reserve_status_id = 1, false)) AS rows_due FROM reservations
UNION ALL
SELECT 'reservations' AS table_name, 6 AS night, DATE '2026-06-30' + INTERVAL 5 DAY AS run_date, count(*) FILTER (WHERE COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 5 DAY - INTERVAL 3 MONTH AND reserve_status_id = 1, false) AND NOT COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 4 DAY - INTERVAL 3 MONTH AND reserve_status_id = 1, false)) AS rows_due FROM reservations
UNION ALL
SELECT 'reservations' AS table_name, 7 AS night, DATE '2026-06-30' + INTERVAL 6 DAY AS run_date, count(*) FILTER (WHERE COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 6 DAY - INTERVAL 3 MONTH AND reserve_status_id = 1, false) AND NOT COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 5 DAY - INTERVAL 3 MONTH AND reserve_status_id = 1, false)) AS rows_due FROM reservations
UNION ALL
SELECT 'invalid_reservations' AS table_name, 1 AS night, DATE '2026-06-30' + INTERVAL 0 DAY AS run_date, count(*) FILTER (WHERE COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 0 DAY - INTERVAL 3 MONTH, false)) AS rows_due FROM invalid_reservations
UNION ALL
SELECT 'invalid_reservations' AS table_name, 2 AS night, DATE '2026-06-30' + INTERVAL 1 DAY AS run_date, count(*) FILTER (WHERE COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 1 DAY - INTERVAL 3 MONTH, false) AND NOT COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 0 DAY - INTERVAL 3 MONTH, false)) AS rows_due FROM invalid_reservations
UNION ALL
SELECT 'invalid_reservations' AS table_name, 3 AS night, DATE '2026-06-30' + INTERVAL 2 DAY AS run_date, count(*) FILTER (WHERE COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 2 DAY - INTERVAL 3 MONTH, false) AND NOT COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 1 DAY - INTERVAL 3 MONTH, false)) AS rows_due FROM invalid_reservations
UNION ALL
SELECT 'invalid_reservations' AS table_name, 4 AS night, DATE '2026-06-30' + INTERVAL 3 DAY AS run_date, count(*) FILTER (WHERE COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 3 DAY - INTERVAL 3 MONTH, false) AND NOT COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 2 DAY - INTERVAL 3 MONTH, false)) AS rows_due FROM invalid_reservations
UNION ALL
SELECT 'invalid_reservations' AS table_name, 5 AS night, DATE '2026-06-30' + INTERVAL 4 DAY AS run_date, count(*) FILTER (WHERE COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 4 DAY - INTERVAL 3 MONTH, false) AND NOT COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 3 DAY - INTERVAL 3 MONTH, false)) AS rows_due FROM invalid_reservations
UNION ALL
SELECT 'invalid_reservations' AS table_name, 6 AS night, DATE '2026-06-30' + INTERVAL 5 DAY AS run_date, count(*) FILTER (WHERE COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 5 DAY - INTERVAL 3 MONTH, false) AND NOT COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 4 DAY - INTERVAL 3 MONTH, false)) AS rows_due FROM invalid_reservations
UNION ALL
SELECT 'invalid_reservations' AS table_name, 7 AS night, DATE '2026-06-30' + INTERVAL 6 DAY AS run_date, count(*) FILTER (WHERE COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 6 DAY - INTERVAL 3 MONTH, false) AND NOT COALESCE(last_updated < DATE '2026-06-30' + INTERVAL 5 DAY - INTERVAL 3 MONTH, false)) AS rows_due FROM invalid_reservations
UNION ALL
SELECT 'tokens' AS table_name, 1 AS night, DATE '2026-06-30' + INTERVAL 0 DAY AS run_date, count(*) FILTER (WHERE COALESCE(lastupdate_date < DATE '2026-06-30' + INTERVAL 0 DAY - INTERVAL 3 MONTH AND status_id IN (1, 2, 3), false)) AS rows_due FROM tokens
UNION ALL
SELECT 'tokens' AS table_name, 2 AS night, DATE '2026-06-30' + INTERVAL 1 DAY AS run_date, count(*) FILTER (WHERE COALESCE(lastupdate_date < DATE '2026-06-30' + INTERVAL 1 DAY - INTERVAL 3 MONTH AND status_id IN (1, 2, 3), false) AND NOT COALESCE(lastupdate_date < DATE '2026-06-30' + INTERVAL 0 DAY - INTERVAL 3 MONTH AND status_id IN (1, 2, 3), false)) AS rows_due FROM tokens
UNION ALL
SELECT 'tokens' AS table_name, 3 AS night, DATE '2026-06-30' + INTERVAL 2 DAY AS run_date, count(*) FILTER (WHERE COALESCE(lastupdate_date < DATE '2026-06-30' + INTERVAL 2 DAY - INTERVAL 3 MONTH AND status_id IN (1, 2, 3), false) AND NOT COALESCE(lastupdate_date < DATE '2026-06-30' + INTERVAL 1 DAY - INTERVAL 3 MONTH AND status_id IN (1, 2, 3), false)) AS rows_due FROM tokens
UNION ALL
SELECT 'tokens' AS table_name, 4 AS night, DATE '2026-06-30' + INTERVAL 3 DAY AS run_date, count(*) FILTER (WHERE COALESCE(lastupdate_date < DATE '2026-06-30' + INTERVAL 3 DAY - INTERVAL 3 MONTH AND status_id IN (1, 2, 3), false) AND NOT COALESCE(lastupdate_date < DATE '2026-06-30' + INTERVAL 2 DAY - INTERVAL 3 MONTH AND status_id IN (1, 2, 3), false)) AS rows_due FROM tokens
UNION ALL
SELECT 'tokens' AS table_name, 5 AS night, DATE '2026-06-30' + INTERVAL 4 DAY AS run_date, count(*) FILTER (WHERE COALESCE(lastupdate_date < DATE '2026-06-30' + INTERVAL 4 DAY - INTERVAL 3 MONTH AND status_id IN (1, 2, 3), false) AND NOT COALESCE(lastupdate_date < DATE '2026-06-30' + INTERVAL 3 DAY - INTERVAL 3 MONTH AND status_id IN (1, 2, 3), false)) AS rows_due FROM tokens
UNION ALL
SELECT 'tokens' AS table_name, 6 AS night, DATE '2026-06-30' + INTERVAL 5 DAY AS run_date, count(*) FILTER (WHERE COALESCE(lastupdate_date < DATE '2026-06-30' + INTERVAL 5 DAY - INTERVAL 3 MONTH AND status_id IN (1, 2, 3), false) AND NOT COALESCE(lastupdate_date < DATE '2026-06-30' + INTERVAL 4 DAY - INTERVAL 3 MONTH AND status_id IN (1, 2, 3), false)) AS rows_due FROM tokens
UNION ALL
SELECT 'tokens' AS table_name, 7 AS night, DATE '2026-06-30' + INTERVAL 6 DAY AS run_date, count(*) FILTER (WHERE COALESCE(lastupdate_date < DATE '2026-06-30' + INTERVAL 6 DAY - INTERVAL 3 MONTH AND status_id IN (1, 2, 3), false) AND NOT COALESCE(lastupdate_date < DATE '2026-06-30' + INTERVAL 5 DAY - INTERVAL 3 MONTH AND status_id IN (1, 2, 3), false)) AS rows_due FROM tokens
UNION ALL
SELECT 'transaction_log' AS table_name, 1 AS night, DATE '2026-06-30' + INTERVAL 0 DAY AS run_date, count(*) FILTER (WHERE COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 0 DAY - INTERVAL 31 DAY, false)) AS rows_due FROM transaction_log
UNION ALL
SELECT 'transaction_log' AS table_name, 2 AS night, DATE '2026-06-30' + INTERVAL 1 DAY AS run_date, count(*) FILTER (WHERE COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 1 DAY - INTERVAL 31 DAY, false) AND NOT COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 0 DAY - INTERVAL 31 DAY, false)) AS rows_due FROM transaction_log
UNION ALL
SELECT 'transaction_log' AS table_name, 3 AS night, DATE '2026-06-30' + INTERVAL 2 DAY AS run_date, count(*) FILTER (WHERE COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 2 DAY - INTERVAL 31 DAY, false) AND NOT COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 1 DAY - INTERVAL 31 DAY, false)) AS rows_due FROM transaction_log
UNION ALL
SELECT 'transaction_log' AS table_name, 4 AS night, DATE '2026-06-30' + INTERVAL 3 DAY AS run_date, count(*) FILTER (WHERE COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 3 DAY - INTERVAL 31 DAY, false) AND NOT COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 2 DAY - INTERVAL 31 DAY, false)) AS rows_due FROM transaction_log
UNION ALL
SELECT 'transaction_log' AS table_name, 5 AS night, DATE '2026-06-30' + INTERVAL 4 DAY AS run_date, count(*) FILTER (WHERE COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 4 DAY - INTERVAL 31 DAY, false) AND NOT COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 3 DAY - INTERVAL 31 DAY, false)) AS rows_due FROM transaction_log
UNION ALL
SELECT 'transaction_log' AS table_name, 6 AS night, DATE '2026-06-30' + INTERVAL 5 DAY AS run_date, count(*) FILTER (WHERE COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 5 DAY - INTERVAL 31 DAY, false) AND NOT COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 4 DAY - INTERVAL 31 DAY, false)) AS rows_due FROM transaction_log
UNION ALL
SELECT 'transaction_log' AS table_name, 7 AS night, DATE '2026-06-30' + INTERVAL 6 DAY AS run_date, count(*) FILTER (WHERE COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 6 DAY - INTERVAL 31 DAY, false) AND NOT COALESCE(creation_date < DATE '2026-06-30' + INTERVAL 5 DAY - INTERVAL 31 DAY, false)) AS rows_due FROM transaction_log
)
