-- The null and the repeated ids.
SELECT emp_id, sum(prev_count)::BIGINT AS prev_rows, sum(curr_count)::BIGINT AS curr_rows,
    count(*) FILTER (prev_count > 0) AS prev_variants, count(*) FILTER (curr_count > 0) AS curr_variants,
    if(emp_id IS NULL OR prev_rows = 0, curr_rows, prev_rows * curr_rows) AS audit_rows
FROM variants GROUP BY emp_id HAVING emp_id IS NULL OR prev_rows > 1 OR curr_rows > 1
