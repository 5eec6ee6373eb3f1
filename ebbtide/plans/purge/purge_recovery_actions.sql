-- Finished recovery actions created more than 31 days before 2026-06-30.
SELECT * FROM recovery_actions WHERE status_id IN (1, 3, 6, 7) AND creation_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 31 DAY
