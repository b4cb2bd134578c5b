-- Per increment, its records of each troublesome kind.
WITH overtaken AS (
    SELECT record_id FROM records r
    SEMI JOIN (SELECT emp_id, batch_date, max(n) AS n FROM records GROUP BY ALL) earlier
        ON earlier.emp_id = r.emp_id AND earlier.batch_date < r.batch_date AND earlier.n > r.n
)
SELECT batch_date, count(*) AS delivered, count(DISTINCT record_id) AS record_count,
    count(DISTINCT record_id) FILTER (emp_id IS NULL) AS null_ids,
    count(DISTINCT record_id) FILTER (batch_date > changed_at::DATE) AS late,
    count(DISTINCT record_id) FILTER (record_id IN (FROM overtaken)) AS overtaken,
    greatest(max(batch_date - changed_at::DATE), 0)::INT AS max_days_late
FROM employee_feed GROUP BY batch_date
