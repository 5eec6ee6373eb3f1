-- One capped age sweep at 2026-06-30 03:00: of the 500 lowest login ids, those dated before one year ago.
WITH h AS (SELECT login_id, login_date FROM logins ORDER BY login_id LIMIT 500)
SELECT login_id, login_date FROM h WHERE login_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 1 YEAR
