-- Each login's 1-based position in login id order.
SELECT login_id, CAST(row_number() OVER (ORDER BY login_id) AS BIGINT) AS position FROM logins
