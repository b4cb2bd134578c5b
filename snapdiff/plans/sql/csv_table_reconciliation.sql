-- The ids whose rows differ, as multisets, between the export and the table.
WITH both_copies AS (
    SELECT 'csv' AS origin, * EXCLUDE (side) FROM csv_valid WHERE side = 'curr'
    UNION ALL
    SELECT 'table', emp_id, nullif(first_name, ''), nullif(last_name, ''), nullif(dept, ''), nullif(role, ''),
        nullif(location, ''), salary, bonus, age, years_exp, manager_id, team_size, if(isnan(rating), NULL, rating),
        nullif(status, ''), nullif(email, '')
    FROM employees_curr
),
counted AS (
    SELECT * EXCLUDE (origin),
        count(*) FILTER (origin = 'csv') AS in_csv, count(*) FILTER (origin = 'table') AS in_table
    FROM both_copies WHERE emp_id IS NOT NULL GROUP BY ALL
)
SELECT emp_id,
    CASE WHEN sum(in_table) = 0 THEN 'only_csv' WHEN sum(in_csv) = 0 THEN 'only_table' ELSE 'different' END AS verdict,
    sum(in_csv)::BIGINT AS csv_rows, sum(in_table)::BIGINT AS table_rows
FROM counted GROUP BY emp_id HAVING bool_or(in_csv <> in_table)
