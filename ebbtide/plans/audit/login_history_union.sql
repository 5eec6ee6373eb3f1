-- Each login once across live and archive: live values, else the archive copy with the latest
-- archive date (ties settled by the greatest customer id, then login date).
WITH live AS (SELECT login_id, customer_id, login_date, 'live' AS source FROM logins),
arch AS (
    SELECT login_id, customer_id, login_date, 'archive' AS source,
           row_number() OVER (PARTITION BY login_id ORDER BY archive_date DESC, customer_id DESC NULLS LAST, login_date DESC NULLS LAST) AS rn
    FROM login_archive
    WHERE login_id NOT IN (SELECT login_id FROM logins)
)
SELECT * FROM live
UNION ALL
SELECT login_id, customer_id, login_date, source FROM arch WHERE rn = 1
