-- Rows added and removed per job and table when the twelve retention jobs run in order at
-- 2026-06-30 03:00, each on the tables the earlier jobs left.
WITH
l_ranked AS (SELECT l.*, CASE WHEN customer_id IS NOT NULL THEN row_number() OVER (PARTITION BY customer_id ORDER BY login_date DESC NULLS FIRST, login_id DESC) END AS rn FROM logins l),
l_selected AS (
    SELECT login_id FROM l_ranked
    WHERE (customer_id IS NOT NULL AND customer_id < 7000000000 AND rn > 1) OR login_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 1 YEAR
),
l_moved AS (SELECT * FROM logins WHERE login_id IN (SELECT login_id FROM l_selected) AND login_id NOT IN (SELECT login_id FROM login_archive)),
l_removed AS (
    SELECT * FROM logins
    WHERE login_id IN (SELECT login_id FROM l_selected)
       OR login_id IN (SELECT login_id FROM login_archive WHERE archive_date = CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE))
),
logins1 AS (SELECT * FROM logins WHERE login_id NOT IN (SELECT login_id FROM l_removed)),
archive1 AS (
    SELECT login_id, login_date FROM login_archive
    UNION ALL SELECT login_id, login_date FROM l_moved
),
t_ranked AS (SELECT l.*, row_number() OVER (PARTITION BY customer_id ORDER BY login_date DESC NULLS FIRST, login_id DESC) AS rn FROM logins1 l WHERE customer_id >= 7000000000),
t_removed AS (SELECT * FROM t_ranked WHERE rn > 1),
f_ranked AS (SELECT f.*, CASE WHEN customer_id IS NOT NULL THEN row_number() OVER (PARTITION BY customer_id ORDER BY login_date DESC NULLS FIRST, login_id DESC) END AS rn FROM failed_logins f),
f_selected AS (
    SELECT login_id FROM f_ranked
    WHERE (customer_id IS NOT NULL AND rn > 5) OR login_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 1 YEAR
),
f_moved AS (SELECT * FROM failed_logins WHERE login_id IN (SELECT login_id FROM f_selected) AND login_id NOT IN (SELECT login_id FROM failed_login_archive)),
f_removed AS (
    SELECT * FROM failed_logins
    WHERE login_id IN (SELECT login_id FROM f_selected)
       OR login_id IN (SELECT login_id FROM failed_login_archive WHERE archive_date = CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE))
),
farchive1 AS (
    SELECT login_id, login_date FROM failed_login_archive
    UNION ALL SELECT login_id, login_date FROM f_moved
),
k11 AS (
    SELECT DISTINCT notification_key FROM notification_details
    WHERE last_updated <= TIMESTAMP '2026-06-30 03:00:00' - INTERVAL 9 MONTH
      AND template_name NOT IN ('WinnerNotification')
      AND notification_key IS NOT NULL
      AND notification_key NOT IN (SELECT notification_key FROM notification_errors)
),
details1 AS (SELECT * FROM notification_details WHERE notification_key NOT IN (SELECT notification_key FROM k11) OR notification_key IS NULL),
errors1 AS (SELECT * FROM notification_errors WHERE notification_key NOT IN (SELECT notification_key FROM k11) OR notification_key IS NULL),
requests1 AS (SELECT * FROM notification_requests WHERE notification_key NOT IN (SELECT notification_key FROM k11) OR notification_key IS NULL),
k12 AS (
    SELECT DISTINCT notification_key FROM errors1
    WHERE error_time <= TIMESTAMP '2026-06-30 03:00:00' - INTERVAL 1 YEAR AND notification_key IS NOT NULL
),
report AS (
    SELECT 'archive_logins' AS job, 'logins' AS table_name, 0 AS rows_added, (SELECT count(*) FROM l_removed) AS rows_removed
    UNION ALL SELECT 'archive_logins', 'login_archive', (SELECT count(*) FROM l_moved), 0
    UNION ALL SELECT 'trim_listed_accounts', 'logins', 0, (SELECT count(*) FROM t_removed)
    UNION ALL SELECT 'archive_failed_logins', 'failed_logins', 0, (SELECT count(*) FROM f_removed)
    UNION ALL SELECT 'archive_failed_logins', 'failed_login_archive', (SELECT count(*) FROM f_moved), 0
    UNION ALL SELECT 'purge_login_archive', 'login_archive', 0, (SELECT count(*) FROM archive1 WHERE login_date <= CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 1 YEAR)
    UNION ALL SELECT 'purge_failed_login_archive', 'failed_login_archive', 0, (SELECT count(*) FROM farchive1 WHERE login_date <= CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 1 YEAR)
    UNION ALL SELECT 'purge_recovery_actions', 'recovery_actions', 0, (SELECT count(*) FROM recovery_actions WHERE status_id IN (1, 3, 6, 7) AND creation_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 31 DAY)
    UNION ALL SELECT 'purge_reservations', 'reservations', 0, (SELECT count(*) FROM reservations WHERE reserve_status_id = 1 AND last_updated < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 3 MONTH)
    UNION ALL SELECT 'purge_invalid_reservations', 'invalid_reservations', 0, (SELECT count(*) FROM invalid_reservations WHERE last_updated < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 3 MONTH)
    UNION ALL SELECT 'purge_tokens', 'tokens', 0, (SELECT count(*) FROM tokens WHERE status_id IN (1, 2, 3) AND lastupdate_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 3 MONTH)
    UNION ALL SELECT 'purge_transactions', 'transaction_log', 0, (SELECT count(*) FROM transaction_log WHERE creation_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 31 DAY)
    UNION ALL SELECT 'purge_notifications', 'notification_details', 0, (SELECT count(*) FROM notification_details WHERE notification_key IN (SELECT notification_key FROM k11))
    UNION ALL SELECT 'purge_notifications', 'notification_errors', 0, (SELECT count(*) FROM notification_errors WHERE notification_key IN (SELECT notification_key FROM k11))
    UNION ALL SELECT 'purge_notifications', 'notification_requests', 0, (SELECT count(*) FROM notification_requests WHERE notification_key IN (SELECT notification_key FROM k11))
    UNION ALL SELECT 'purge_notification_errors', 'notification_details', 0, (SELECT count(*) FROM details1 WHERE notification_key IN (SELECT notification_key FROM k12))
    UNION ALL SELECT 'purge_notification_errors', 'notification_errors', 0, (SELECT count(*) FROM errors1 WHERE notification_key IN (SELECT notification_key FROM k12))
    UNION ALL SELECT 'purge_notification_errors', 'notification_requests', 0, (SELECT count(*) FROM requests1 WHERE notification_key IN (SELECT notification_key FROM k12))
)
SELECT job, table_name, CAST(rows_added AS BIGINT) AS rows_added, CAST(rows_removed AS BIGINT) AS rows_removed FROM report
