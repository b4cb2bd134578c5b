-- Per manager, the ids whose spelled-out chain holds them.
WITH fates AS (
    SELECT emp_id, sum(prev_count) = 0 AS is_new, bool_or(prev_count = 0 OR curr_count = 0) AS differs
    FROM variants GROUP BY emp_id
)
SELECT manager_id, count(*) AS people, count(*) FILTER (is_new) AS inserted,
    count(*) FILTER (differs AND NOT is_new) AS updated
FROM (SELECT emp_id, unnest(chain) AS manager_id FROM chains WHERE side = 'curr') JOIN fates USING (emp_id)
GROUP BY manager_id
