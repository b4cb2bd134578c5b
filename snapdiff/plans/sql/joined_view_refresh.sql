-- Both joins in full, and the rows that they hold a different number of times.
WITH views AS (
    SELECT true AS is_prev, dept_id, a.emp_id, weekly_hours::BIGINT AS weekly_hours, start_date, role, salary, status,
        e.emp_id IS NOT NULL AS has_employee
    FROM assignments_prev a LEFT JOIN employees_prev e ON a.emp_id = e.emp_id
    UNION ALL
    SELECT false, dept_id, a.emp_id, weekly_hours, start_date, role, salary, status, e.emp_id IS NOT NULL
    FROM assignments_curr a LEFT JOIN employees_curr e ON a.emp_id = e.emp_id
)
SELECT * EXCLUDE (is_prev), count(*) FILTER (is_prev) AS prev_count, count(*) FILTER (NOT is_prev) AS curr_count
FROM views GROUP BY ALL HAVING prev_count <> curr_count
