-- The current employees against the pilot rows whose text id stands for a number.
WITH pilot AS (
    SELECT try_cast(trim(emp_id) AS BIGINT) AS id, [
        first_name, last_name, dept, role, location, salary::TEXT, bonus::TEXT, age::TEXT, years_exp::TEXT,
        manager_id::TEXT, team_size::TEXT, replace(rating::TEXT, '-nan', 'nan'), status, email] AS v
    FROM pilot_staff WHERE regexp_full_match(emp_id, ' *[+-]?[0-9]+ *')
)
SELECT c.* EXCLUDE (v), CASE WHEN p.v IS NULL THEN 'I' WHEN p.v IS DISTINCT FROM c.v THEN 'U' ELSE 'NC' END AS cdc_flag
FROM curr c LEFT JOIN pilot p ON p.id = c.emp_id
