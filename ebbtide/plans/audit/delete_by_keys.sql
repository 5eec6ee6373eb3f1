-- Live logins whose id is in the archive on any date.
SELECT * FROM logins WHERE login_id IN (SELECT login_id FROM login_archive)
