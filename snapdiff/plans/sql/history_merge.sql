-- The first versions, closed where they were superseded, and the versions that the merge opens.
SELECT * EXCLUDE (v, cdc_flag), DATE '2025-06-01' AS valid_from,
    if(cdc_flag = 'NC', NULL, DATE '2025-06-16') AS valid_to, cdc_flag = 'NC' AS is_current
FROM clear_prev JOIN clear_flags USING (emp_id)
UNION ALL
SELECT * EXCLUDE (v, cdc_flag), DATE '2025-06-16', NULL, true
FROM clear_curr JOIN clear_flags USING (emp_id) WHERE cdc_flag <> 'NC'
