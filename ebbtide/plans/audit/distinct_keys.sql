-- One row per archived login id with its number of copies.
SELECT login_id, CAST(count(*) AS BIGINT) AS copies FROM login_archive GROUP BY login_id
