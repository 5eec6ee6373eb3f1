-- Logins whose id is present and occurs once.
SELECT * FROM logins WHERE login_id IS NOT NULL AND login_id IN (SELECT login_id FROM logins GROUP BY login_id HAVING count(*) = 1)
