-- Expired tokens removed within the nightly budget at 2026-06-30 03:00: oldest first (then by id),
-- at most 200 batches of 1000, each row labelled with its batch.
WITH e AS (SELECT token_id, lastupdate_date FROM tokens WHERE status_id IN (1, 2, 3) AND lastupdate_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 3 MONTH),
p AS (SELECT token_id, lastupdate_date, row_number() OVER (ORDER BY lastupdate_date, token_id) AS pos FROM e)
SELECT token_id, lastupdate_date, CAST(ceil(pos / 1000.0) AS INTEGER) AS batch FROM p WHERE pos <= 200000
