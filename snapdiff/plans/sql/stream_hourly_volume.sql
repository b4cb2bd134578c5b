-- The distinct records that are at most two days late, per hour and dept.
SELECT date_trunc('hour', changed_at) AS hour_start, dept, count(*) AS record_count,
    count(*) FILTER (is_deleted) AS deletions, count(*) FILTER (batch_date > changed_at::DATE) AS late
FROM (SELECT DISTINCT ON (record_id) * FROM employee_feed)
WHERE batch_date - changed_at::DATE <= 2
GROUP BY ALL
