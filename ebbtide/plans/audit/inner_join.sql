-- Archive rows paired with the live login of the same id.
SELECT a.login_id, a.archive_date, l.login_date AS live_login_date FROM login_archive a JOIN logins l ON a.login_id = l.login_id
