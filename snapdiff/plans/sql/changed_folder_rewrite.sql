-- Per start month, whether both sides hold the same multiset of assignments.
WITH counted AS (
    SELECT date_trunc('month', start_date)::DATE AS start_month, dept_id, emp_id, v,
        count(*) FILTER (is_prev) AS in_prev, count(*) FILTER (NOT is_prev) AS in_curr
    FROM (
        SELECT true AS is_prev, * FROM prev_assignments
        UNION ALL BY NAME SELECT false AS is_prev, * FROM curr_assignments)
    GROUP BY ALL
)
SELECT start_month,
    CASE
        WHEN sum(in_prev) = 0 THEN 'created'
        WHEN sum(in_curr) = 0 THEN 'dropped'
        WHEN bool_and(in_prev = in_curr) THEN 'kept'
        ELSE 'rewritten'
    END AS action,
    sum(in_prev)::BIGINT AS prev_rows, sum(in_curr)::BIGINT AS curr_rows
FROM counted GROUP BY start_month
