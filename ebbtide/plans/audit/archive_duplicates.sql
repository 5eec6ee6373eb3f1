-- Archived logins stored more than once, with copies, distinct archive dates and whether all copies are equal.
WITH r AS (SELECT *, count(*) AS n FROM login_archive GROUP BY ALL)
SELECT login_id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(DISTINCT archive_date) AS BIGINT) AS archive_dates,
       count(*) = 1 AS identical
FROM r GROUP BY login_id HAVING sum(n) > 1
