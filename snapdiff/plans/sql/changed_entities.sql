-- The ids with some row that only one side of a table has.
WITH sightings AS (
    SELECT 'employee' AS kind, 'prev' AS side, emp_id, v FROM prev
    UNION SELECT 'employee', 'curr', emp_id, v FROM curr
    UNION SELECT 'assignments', 'prev', emp_id, list_append(v, dept_id::TEXT) FROM prev_assignments
    UNION SELECT 'assignments', 'curr', emp_id, list_append(v, dept_id::TEXT) FROM curr_assignments
    UNION SELECT 'grants', side, emp_id, [entitlement] FROM access_grants
)
SELECT emp_id, bool_or(kind = 'employee') AS employee_changed, bool_or(kind = 'assignments') AS assignments_changed,
    bool_or(kind = 'grants') AS grants_changed
FROM (SELECT kind, emp_id FROM sightings WHERE emp_id IS NOT NULL GROUP BY kind, emp_id, v HAVING count(*) = 1)
GROUP BY emp_id
