-- Reservations with status exactly 1 (requested).
SELECT * FROM reservations WHERE reserve_status_id = 1
