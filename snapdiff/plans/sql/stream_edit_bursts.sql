-- The runs of records at most 15 minutes apart, among those at most two days late.
WITH marked AS (
    SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY emp_id ORDER BY n) + INTERVAL 15 MINUTE AS starts
    FROM records WHERE batch_date - changed_at::DATE <= 2
)
SELECT emp_id, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS record_count,
    arg_max(record_id, n) AS last_record_id, arg_max(is_deleted, n) AS is_deleted
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY emp_id ORDER BY n) AS burst FROM marked)
GROUP BY emp_id, burst
