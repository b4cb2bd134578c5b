-- Per day, what its last record of each id does to the running state.
WITH daily AS (
    SELECT *, n < max(n) OVER (PARTITION BY emp_id ORDER BY batch_date) AS is_stale
    FROM (SELECT * FROM records QUALIFY n = max(n) OVER (PARTITION BY emp_id, batch_date))
),
applied AS (
    SELECT *, lag(v) OVER by_id AS prior_v,
        coalesce(1 - lag(is_deleted::INT) OVER by_id, (SELECT count(*) FROM prev p WHERE p.emp_id = r.emp_id))
            AS rows_before
    FROM daily r WHERE NOT is_stale
    WINDOW by_id AS (PARTITION BY emp_id ORDER BY batch_date)
),
labelled AS (
    SELECT batch_date, 1 - is_deleted::INT - rows_before AS growth, CASE
        WHEN rows_before = 0 THEN if(is_deleted, 'NC', 'I')
        WHEN is_deleted THEN 'D'
        WHEN prior_v IS NOT NULL THEN if(prior_v IS DISTINCT FROM v, 'U', 'NC')
        WHEN EXISTS (FROM prev p WHERE p.emp_id = r.emp_id AND p.v IS DISTINCT FROM r.v) THEN 'U'
        ELSE 'NC'
    END AS cdc_flag
    FROM applied r
    UNION ALL SELECT batch_date, 0, 'STALE' FROM daily WHERE is_stale
)
SELECT batch_date, count(*) FILTER (cdc_flag = 'I') AS inserted, count(*) FILTER (cdc_flag = 'U') AS updated,
    count(*) FILTER (cdc_flag = 'D') AS deleted, count(*) FILTER (cdc_flag = 'NC') AS unchanged,
    count(*) FILTER (cdc_flag = 'STALE') AS stale,
    ((SELECT count(*) FROM employees_prev) + sum(sum(growth)) OVER (ORDER BY batch_date))::BIGINT AS rows_after
FROM labelled GROUP BY batch_date
