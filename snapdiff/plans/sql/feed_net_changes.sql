-- Each id's last record, if it changes the previous employees.
WITH judged AS (
    SELECT emp_id, record_id, (SELECT count(*) FROM records o WHERE o.emp_id = r.emp_id) AS record_count, CASE
        WHEN NOT EXISTS (FROM prev p WHERE p.emp_id = r.emp_id) THEN if(is_deleted, 'NC', 'I')
        WHEN is_deleted THEN 'D'
        WHEN EXISTS (FROM prev p WHERE p.emp_id = r.emp_id AND p.v IS DISTINCT FROM r.v) THEN 'U'
        ELSE 'NC'
    END AS cdc_flag
    FROM last_records r
)
SELECT j.emp_id, s.* EXCLUDE (record_id, batch_date, changed_at, is_deleted, emp_id, v, n),
    cdc_flag, j.record_id, record_count
FROM judged j LEFT JOIN records s ON s.record_id = j.record_id AND NOT s.is_deleted
WHERE cdc_flag <> 'NC'
