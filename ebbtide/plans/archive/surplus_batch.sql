-- One capped surplus sweep: the 500 lowest surplus login ids of the 100 lowest non-service
-- customers with more than one login.
WITH g AS (
    SELECT customer_id FROM logins WHERE customer_id IS NOT NULL AND customer_id < 7000000000
    GROUP BY customer_id HAVING count(*) > 1 ORDER BY customer_id LIMIT 100
),
r AS (
    SELECT login_id, row_number() OVER (PARTITION BY customer_id ORDER BY login_date DESC NULLS FIRST, login_id DESC) AS rn
    FROM logins WHERE customer_id IN (SELECT customer_id FROM g)
)
SELECT login_id FROM r WHERE rn > 1 ORDER BY login_id LIMIT 500
