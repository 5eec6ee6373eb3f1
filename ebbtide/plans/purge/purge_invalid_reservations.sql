-- Invalidated reservations last updated more than three months before 2026-06-30.
SELECT * FROM invalid_reservations WHERE last_updated < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 3 MONTH
