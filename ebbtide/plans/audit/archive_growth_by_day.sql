-- Rows per archive date in each login archive, distinct ids, and rows whose id is still live.
SELECT 'login_archive' AS table_name, archive_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT login_id) AS BIGINT) AS distinct_ids,
       CAST(count(*) FILTER (WHERE login_id IN (SELECT login_id FROM logins)) AS BIGINT) AS still_live
FROM login_archive GROUP BY archive_date
UNION ALL
SELECT 'failed_login_archive', archive_date, CAST(count(*) AS BIGINT), CAST(count(DISTINCT login_id) AS BIGINT),
       CAST(count(*) FILTER (WHERE login_id IN (SELECT login_id FROM failed_logins)) AS BIGINT)
FROM failed_login_archive GROUP BY archive_date
