-- Each customer's newest login (NULL dates first, then latest date, then highest id).
SELECT customer_id, login_id, login_date FROM (
    SELECT customer_id, login_id, login_date,
           row_number() OVER (PARTITION BY customer_id ORDER BY login_date DESC NULLS FIRST, login_id DESC) AS rn
    FROM logins WHERE customer_id IS NOT NULL
) WHERE rn = 1
