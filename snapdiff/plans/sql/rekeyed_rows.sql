-- The emails held by one gone id, one new id and no other.
WITH holders AS (
    SELECT DISTINCT emp_id, lower(trim(email, ' ')) AS email,
        EXISTS (FROM employees_prev e WHERE e.emp_id = h.emp_id) AS in_prev,
        EXISTS (FROM employees_curr e WHERE e.emp_id = h.emp_id) AS in_curr
    FROM (FROM employees_prev UNION ALL FROM employees_curr) h
    WHERE emp_id IS NOT NULL AND trim(h.email, ' ') <> ''
)
SELECT email, min(emp_id) FILTER (in_prev) AS old_emp_id, min(emp_id) FILTER (in_curr) AS new_emp_id
FROM holders
GROUP BY email HAVING count(*) = 2 AND count(*) FILTER (NOT in_prev) = 1 AND count(*) FILTER (NOT in_curr) = 1
