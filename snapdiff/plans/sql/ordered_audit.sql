-- The audit's rows, numbered in key order.
SELECT row_number() OVER (ORDER BY emp_id NULLS FIRST, cdc_flag) AS row_no, emp_id, cdc_flag
FROM full_audit WHERE cdc_flag <> 'D'
