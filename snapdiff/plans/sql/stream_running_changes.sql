-- Each record against its id's preceding one that is not stale.
WITH marked AS (
    SELECT *, min(batch_date) OVER (PARTITION BY emp_id ORDER BY n DESC) < batch_date AS is_stale FROM records
)
SELECT record_id, emp_id,
    CASE
        WHEN lag(is_deleted, 1, true) OVER by_id THEN if(is_deleted, 'NC', 'I')
        WHEN is_deleted THEN 'D'
        WHEN lag(v) OVER by_id IS DISTINCT FROM v THEN 'U'
        ELSE 'NC'
    END AS cdc_flag,
    lag(record_id) OVER by_id AS prior_record_id
FROM marked WHERE NOT is_stale
WINDOW by_id AS (PARTITION BY emp_id ORDER BY n)
UNION ALL
SELECT record_id, emp_id, 'STALE', NULL FROM marked WHERE is_stale
