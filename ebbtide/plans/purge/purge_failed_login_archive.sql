-- Archived failed logins dated at or before one year before 2026-06-30.
SELECT * FROM failed_login_archive WHERE login_date <= CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 1 YEAR
