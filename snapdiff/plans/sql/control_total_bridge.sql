-- Per dept, the salaries behind each kind of movement.
WITH bookings AS (
    SELECT dept, salary AS opening FROM clear_prev
    UNION ALL BY NAME SELECT dept, salary AS inserted FROM clear_curr ANTI JOIN clear_prev USING (emp_id)
    UNION ALL BY NAME SELECT dept, salary AS deleted FROM clear_prev ANTI JOIN clear_curr USING (emp_id)
    UNION ALL BY NAME SELECT c.dept, c.salary AS moved_in
        FROM clear_prev p JOIN clear_curr c USING (emp_id) WHERE p.dept IS DISTINCT FROM c.dept
    UNION ALL BY NAME SELECT p.dept, p.salary AS moved_out
        FROM clear_prev p JOIN clear_curr c USING (emp_id) WHERE p.dept IS DISTINCT FROM c.dept
    UNION ALL BY NAME SELECT c.dept, coalesce(c.salary, 0) - coalesce(p.salary, 0) AS adjusted
        FROM clear_prev p JOIN clear_curr c USING (emp_id) WHERE p.dept IS NOT DISTINCT FROM c.dept
    UNION ALL BY NAME SELECT dept, salary AS closing FROM clear_curr
)
SELECT dept, coalesce(sum(COLUMNS(* EXCLUDE (dept))), 0)::BIGINT FROM bookings GROUP BY dept
