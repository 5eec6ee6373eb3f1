-- Failed logins stamped with the run date 2026-06-30.
SELECT *, CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) AS archive_date FROM failed_logins
