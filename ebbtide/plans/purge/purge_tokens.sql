-- Validated, expired or invalidated tokens last updated more than three months before 2026-06-30.
SELECT * FROM tokens WHERE status_id IN (1, 2, 3) AND lastupdate_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 3 MONTH
