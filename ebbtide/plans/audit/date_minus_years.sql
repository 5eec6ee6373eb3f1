-- Per login, the date one calendar year before its login date.
SELECT login_id, CAST(CAST(login_date AS DATE) - INTERVAL 1 YEAR AS DATE) AS minus_1y FROM logins
