-- One label per current assignment, with null matching null in the key.
SELECT c.* EXCLUDE (v), CASE WHEN match_count = 0 THEN 'I' WHEN equal_count = 0 THEN 'U' ELSE 'NC' END AS cdc_flag,
    match_count
FROM curr_assignments c, LATERAL (
    SELECT count(*) AS match_count, count(*) FILTER (p.v IS NOT DISTINCT FROM c.v) AS equal_count
    FROM prev_assignments p
    WHERE p.dept_id IS NOT DISTINCT FROM c.dept_id AND p.emp_id IS NOT DISTINCT FROM c.emp_id)
