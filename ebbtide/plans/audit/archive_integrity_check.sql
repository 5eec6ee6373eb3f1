-- Both login archives against their live tables: rows, ids still live, repeated ids and identical extra copies.
SELECT 'login_archive' AS table_name,
       CAST((SELECT count(*) FROM login_archive) AS BIGINT) AS archive_rows,
       CAST((SELECT count(DISTINCT login_id) FROM login_archive WHERE login_id IN (SELECT login_id FROM logins)) AS BIGINT) AS live_also_archived,
       CAST((SELECT count(*) FROM (SELECT login_id FROM login_archive WHERE login_id IS NOT NULL GROUP BY login_id HAVING count(*) > 1)) AS BIGINT) AS repeated_ids,
       CAST((SELECT count(*) FROM login_archive) - (SELECT count(*) FROM (SELECT DISTINCT * FROM login_archive)) AS BIGINT) AS identical_extra_rows
UNION ALL
SELECT 'failed_login_archive',
       CAST((SELECT count(*) FROM failed_login_archive) AS BIGINT),
       CAST((SELECT count(DISTINCT login_id) FROM failed_login_archive WHERE login_id IN (SELECT login_id FROM failed_logins)) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT login_id FROM failed_login_archive WHERE login_id IS NOT NULL GROUP BY login_id HAVING count(*) > 1)) AS BIGINT),
       CAST((SELECT count(*) FROM failed_login_archive) - (SELECT count(*) FROM (SELECT DISTINCT * FROM failed_login_archive)) AS BIGINT)
