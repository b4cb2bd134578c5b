-- The state of each id in the base (o), the current snapshot (a) and the replayed feed (b), null where it is absent.
WITH sides AS (
    SELECT emp_id, p.v AS o, c.v AS a, r.rows[1] AS b
    FROM clear_prev p FULL JOIN clear_curr c USING (emp_id) FULL JOIN replayed r USING (emp_id)
    WHERE emp_id NOT IN (SELECT emp_id FROM variants WHERE emp_id IS NOT NULL EXCEPT FROM clear_ids)
),
judged AS (
    SELECT emp_id,
        CASE
            WHEN a IS NOT DISTINCT FROM b THEN if(a IS NOT DISTINCT FROM o, 'unchanged', 'same')
            WHEN b IS NOT DISTINCT FROM o THEN 'only_a'
            WHEN a IS NOT DISTINCT FROM o THEN 'only_b'
            WHEN o IS NULL OR a IS NULL OR b IS NULL OR list_bool_or([
                (o[i] IS DISTINCT FROM a[i]) AND (o[i] IS DISTINCT FROM b[i]) AND (a[i] IS DISTINCT FROM b[i])
                FOR i IN range(1, 15)]) THEN 'conflict'
            ELSE 'merged'
        END AS outcome,
        CASE outcome
            WHEN 'conflict' THEN o
            WHEN 'only_b' THEN b
            WHEN 'merged' THEN [if(b[i] IS DISTINCT FROM o[i], b[i], a[i]) FOR i IN range(1, 15)]
            ELSE a
        END AS m
    FROM sides
)
SELECT emp_id, m[1] AS first_name, m[2] AS last_name, m[3] AS dept, m[4] AS role, m[5] AS location,
    m[6]::BIGINT AS salary, m[7]::BIGINT AS bonus, m[8]::BIGINT AS age, m[9]::BIGINT AS years_exp,
    m[10]::BIGINT AS manager_id, m[11]::BIGINT AS team_size, m[12]::DOUBLE AS rating, m[13] AS status, m[14] AS email,
    outcome, m IS NOT NULL AS present
FROM judged
