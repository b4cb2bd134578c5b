-- The ids whose replayed rows are not their current ones.
WITH extracted AS (
    SELECT emp_id, list(v ORDER BY v) AS rows FROM variants WHERE emp_id IS NOT NULL AND curr_count > 0 GROUP BY emp_id
)
SELECT emp_id,
    CASE WHEN e.rows IS NULL THEN 'only_replayed' WHEN r.rows IS NULL THEN 'only_extracted' ELSE 'different' END
        AS verdict,
    record_id
FROM replayed r FULL JOIN extracted e USING (emp_id) LEFT JOIN last_records USING (emp_id)
WHERE r.rows IS DISTINCT FROM e.rows
