-- Per table, the rows read and the audit rows of each kind.
WITH marks AS (
    SELECT 'employees' AS table_name, cdc_flag AS mark FROM full_audit
    UNION ALL SELECT 'employees', 'prev' FROM employees_prev
    UNION ALL SELECT 'employees', 'curr' FROM employees_curr
    UNION ALL SELECT 'assignments', cdc_flag FROM assignment_audit
    UNION ALL SELECT 'assignments', 'prev' FROM assignments_prev
    UNION ALL SELECT 'assignments', 'curr' FROM assignments_curr
    UNION ALL SELECT 'access_grants', cdc_flag FROM grant_audit
    UNION ALL SELECT 'access_grants', side FROM access_grants
    UNION ALL SELECT unnest(['employees', 'assignments', 'access_grants']), NULL
)
SELECT table_name, count(*) FILTER (mark = 'prev') AS prev_rows, count(*) FILTER (mark = 'curr') AS curr_rows,
    count(*) FILTER (mark = 'I') AS inserted, count(*) FILTER (mark = 'U') AS updated,
    count(*) FILTER (mark = 'NC') AS unchanged
FROM marks GROUP BY table_name
