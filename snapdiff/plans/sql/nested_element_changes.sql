-- The elements that differ, among the ids with exactly one profile on each side.
WITH single AS (
    SELECT * FROM (
        SELECT true AS is_prev, * FROM profiles_prev UNION ALL BY NAME SELECT false AS is_prev, * FROM profiles_curr)
    WHERE emp_id IS NOT NULL
    WINDOW by_id AS (PARTITION BY emp_id)
    QUALIFY count(*) OVER by_id = 2 AND count(*) FILTER (is_prev) OVER by_id = 1
),
elements AS (
    SELECT is_prev, emp_id, 'prefs' AS column_name,
        unnest(map_keys(prefs)) AS element, unnest(map_values(prefs)) AS value
    FROM single
    UNION
    SELECT * FROM (
        SELECT is_prev, emp_id, 'skills', unnest(skills), unnest(skills) AS value FROM single
        UNION
        SELECT is_prev, emp_id, 'address', unnest(['street', 'town', 'postcode']),
            unnest([address.street, address.town, address.postcode])
        FROM single)
    WHERE value IS NOT NULL
)
SELECT emp_id, column_name, element,
    CASE WHEN p.is_prev IS NULL THEN 'I' WHEN c.is_prev IS NULL THEN 'D' ELSE 'U' END AS cdc_flag,
    p.value AS old_value, c.value AS new_value
FROM (FROM elements WHERE is_prev) p FULL JOIN (FROM elements WHERE NOT is_prev) c USING (emp_id, column_name, element)
WHERE cdc_flag <> 'U' OR p.value IS DISTINCT FROM c.value
