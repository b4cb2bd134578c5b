-- The summaries of both snapshots, each computed afresh, side by side.
WITH summaries AS (
    SELECT side, dept, status, [count(*), sum(salary)::BIGINT, max(salary)] AS v
    FROM (SELECT 'prev' AS side, * FROM employees_prev UNION ALL SELECT 'curr', * FROM employees_curr)
    GROUP BY side, dept, status
),
p AS (FROM summaries WHERE side = 'prev'),
c AS (FROM summaries WHERE side = 'curr')
SELECT coalesce(c.dept, p.dept) AS dept, coalesce(c.status, p.status) AS status,
    coalesce(c.v[1], 0) AS headcount, c.v[2] AS salary_sum, c.v[3] AS salary_max,
    CASE WHEN p.v IS NULL THEN 'I' WHEN c.v IS NULL THEN 'D' WHEN p.v IS DISTINCT FROM c.v THEN 'U' ELSE 'NC' END
        AS cdc_flag
FROM p FULL JOIN c ON p.dept IS NOT DISTINCT FROM c.dept AND p.status IS NOT DISTINCT FROM c.status
