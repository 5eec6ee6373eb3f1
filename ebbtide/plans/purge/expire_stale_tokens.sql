-- Every token, with validated tokens last updated more than three months before 2026-06-30 set to expired.
SELECT token_id, customer_id, token_type, token_value,
       CASE WHEN status_id = 1 AND lastupdate_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 3 MONTH THEN 2 ELSE status_id END AS status_id,
       creation_date, lastupdate_date
FROM tokens
