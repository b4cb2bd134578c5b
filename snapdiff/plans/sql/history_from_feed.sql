-- One version per record that really changes its id.
WITH turning_points AS (
    SELECT * FROM records
    WINDOW by_id AS (PARTITION BY emp_id ORDER BY n)
    QUALIFY is_deleted OR lag(is_deleted, 1, true) OVER by_id OR lag(v) OVER by_id IS DISTINCT FROM v
)
SELECT emp_id, (row_number() OVER (PARTITION BY emp_id ORDER BY n))::INT AS version_no,
    * EXCLUDE (record_id, batch_date, changed_at, is_deleted, emp_id, v, n)
FROM (
    SELECT *, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY emp_id ORDER BY n) AS valid_to
    FROM turning_points)
WHERE NOT is_deleted
