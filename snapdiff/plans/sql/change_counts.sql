-- The rows read, and the audit rows of each kind.
SELECT (SELECT count(*) FROM employees_prev) AS prev_rows, (SELECT count(*) FROM employees_curr) AS curr_rows,
    count(*) FILTER (cdc_flag = 'I') AS inserted, count(*) FILTER (cdc_flag = 'U') AS updated,
    count(*) FILTER (cdc_flag = 'NC') AS unchanged, count(*) FILTER (cdc_flag = 'D') AS prev_only
FROM full_audit
