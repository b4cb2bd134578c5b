-- Each id ever seen, with its latest values and the dates of its life.
WITH seen AS (
    SELECT emp_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_changed
    FROM roster_audit WHERE cdc_flag IN ('I', 'U') GROUP BY emp_id
)
SELECT emp_id, unnest(v), first_seen, last_changed, d.n IS NOT NULL AS is_deleted, d.snapshot_date AS deleted_on
FROM (SELECT * FROM roster QUALIFY n = max(n) OVER (PARTITION BY emp_id)) latest
JOIN seen USING (emp_id) LEFT JOIN dates d ON d.n = latest.n + 1
