-- Tokens the purge keeps at 2026-06-30 03:00: not (status 1, 2 or 3 and last updated before three months ago).
SELECT * FROM tokens
WHERE NOT COALESCE(status_id IN (1, 2, 3) AND lastupdate_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 3 MONTH, false)
