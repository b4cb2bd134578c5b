-- Both archives without the people whom the current snapshot lacks, and without references to them.
WITH erased AS (SELECT emp_id FROM prev WHERE emp_id IS NOT NULL EXCEPT SELECT emp_id FROM curr)
SELECT 'employee_feed' AS table_name, batch_date AS archive_date, record_id, emp_id,
    CASE WHEN manager_id IN (FROM erased) THEN NULL ELSE manager_id END AS manager_id, salary, status
FROM employee_feed ANTI JOIN erased USING (emp_id)
UNION ALL
SELECT 'roster_snapshots', snapshot_date, NULL, emp_id, NULL, salary, status
FROM roster_snapshots ANTI JOIN erased USING (emp_id)
