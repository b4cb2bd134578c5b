-- The labels of three runs: the previous employees, the current ones, and those again.
SELECT 1 AS run_no, emp_id, 'I' AS cdc_flag FROM prev
UNION ALL
SELECT 2, emp_id, CASE
    WHEN EXISTS (FROM prev p WHERE p.emp_id = c.emp_id AND p.v IS NOT DISTINCT FROM c.v) THEN 'NC'
    WHEN EXISTS (FROM prev p WHERE p.emp_id = c.emp_id) THEN 'U'
    ELSE 'I'
END
FROM curr c
UNION ALL
SELECT 3, emp_id, if(emp_id IS NULL, 'I', 'NC') FROM curr
