-- The rows that still refer to each deleted id.
SELECT * FROM (
    SELECT emp_id,
        (SELECT count(*) FROM assignments_curr a WHERE a.emp_id = gone.emp_id) AS assignment_rows,
        (SELECT count(*) FROM profiles_curr p WHERE p.emp_id = gone.emp_id) AS profile_rows,
        (SELECT count(*) FROM curr_grants g WHERE g.emp_id = gone.emp_id) AS grant_rows,
        (SELECT count(*) FROM employees_curr e WHERE e.manager_id = gone.emp_id) AS report_rows
    FROM (SELECT emp_id FROM employees_prev EXCEPT SELECT emp_id FROM employees_curr) gone)
WHERE assignment_rows + profile_rows + grant_rows + report_rows > 0
