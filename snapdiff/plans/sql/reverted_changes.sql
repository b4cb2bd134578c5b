-- The values that are equal in the first and the third of three snapshots, but not in the second.
WITH cells AS (
    SELECT emp_id, n, snapshot_date, unnest(['dept_id', 'pay_band', 'salary', 'terms', 'status']) AS column_name,
        unnest([v.dept_id::TEXT, v.pay_band::TEXT, v.salary::TEXT, v.terms, v.status]) AS value
    FROM roster
)
SELECT b.emp_id, b.snapshot_date, b.column_name, c.snapshot_date AS reverted_on, b.value IS NULL AS was_null
FROM cells b
JOIN cells a ON a.emp_id = b.emp_id AND a.column_name = b.column_name AND a.n = b.n - 1
JOIN cells c ON c.emp_id = b.emp_id AND c.column_name = b.column_name AND c.n = b.n + 1
WHERE a.value IS NOT DISTINCT FROM c.value AND a.value IS DISTINCT FROM b.value
