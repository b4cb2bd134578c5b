-- Per column, the ids with each kind of change.
SELECT column_name, (SELECT count(*) FROM clear_flags WHERE cdc_flag IN ('U', 'NC')) AS compared,
    count(emp_id) FILTER (old_text IS NULL) AS filled, count(emp_id) FILTER (new_text IS NULL) AS cleared,
    count(emp_id) FILTER (old_text <> new_text) AS altered, count(emp_id) FILTER (changes = 1) AS sole_change
FROM value_columns
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY emp_id) AS changes FROM changed_cells) USING (column_name)
GROUP BY column_name
