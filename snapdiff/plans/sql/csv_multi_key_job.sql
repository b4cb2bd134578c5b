-- The valid exported lines, labelled on id and dept.
SELECT c.emp_id, c.dept, c.* EXCLUDE (emp_id, dept),
    CASE WHEN p.emp_id IS NULL THEN 'I' WHEN p IS DISTINCT FROM c THEN 'U' ELSE 'NC' END AS cdc_flag
FROM (SELECT * EXCLUDE (side) FROM csv_valid WHERE side = 'curr') c
LEFT JOIN (SELECT * EXCLUDE (side) FROM csv_valid WHERE side = 'prev') p ON p.emp_id = c.emp_id AND p.dept = c.dept
