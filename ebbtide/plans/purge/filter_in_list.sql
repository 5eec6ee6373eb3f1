-- Tokens whose status is 1, 2 or 3.
SELECT * FROM tokens WHERE status_id IN (1, 2, 3)
