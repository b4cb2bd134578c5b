-- For each id, all ids that it reaches through emails with two to ten holders.
WITH RECURSIVE holdings AS (
    SELECT * FROM (
        SELECT DISTINCT emp_id, lower(trim(email, ' ')) AS email
        FROM (
            FROM employees_prev UNION ALL FROM employees_curr
            UNION ALL BY NAME FROM employee_feed WHERE NOT is_deleted))
    WHERE emp_id IS NOT NULL AND email <> ''
    QUALIFY count(*) OVER (PARTITION BY email) BETWEEN 2 AND 10
),
links AS (SELECT DISTINCT a.emp_id, b.emp_id AS other FROM holdings a JOIN holdings b USING (email)),
reached AS (SELECT * FROM links UNION SELECT r.emp_id, l.other FROM reached r JOIN links l ON l.emp_id = r.other)
SELECT emp_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY emp_id
