-- The ids whose state differs with and without the latest increment.
WITH earlier AS (
    SELECT * FROM records WHERE batch_date < (SELECT max(batch_date) FROM employee_feed)
    QUALIFY n = max(n) OVER (PARTITION BY emp_id)
),
restored AS (
    SELECT emp_id, list(v ORDER BY v) AS rows
    FROM (
        SELECT emp_id, v FROM earlier WHERE NOT is_deleted
        UNION SELECT emp_id, v FROM prev ANTI JOIN earlier USING (emp_id))
    WHERE emp_id IS NOT NULL GROUP BY emp_id
)
SELECT emp_id, CASE WHEN replayed.rows IS NULL THEN 'I' WHEN restored.rows IS NULL THEN 'D' ELSE 'U' END AS cdc_flag,
    last_records.record_id AS undone_record_id, earlier.record_id AS restored_record_id
FROM replayed FULL JOIN restored USING (emp_id) LEFT JOIN last_records USING (emp_id) LEFT JOIN earlier USING (emp_id)
WHERE replayed.rows IS DISTINCT FROM restored.rows
