-- Tokens with status 2 (expired); NULL status never matches.
SELECT * FROM tokens WHERE status_id = 2
