-- The exported rows, compared by value in the columns that hold nothing but numbers.
WITH comparable AS (
    SELECT side, f, [
        if(list_contains(text_positions, position), f[position], try_cast(f[position] AS DECIMAL(38, 12))::TEXT)
        FOR position IN range(1, 16)] AS v
    FROM (
        SELECT *, (SELECT coalesce(list(DISTINCT position), []) FROM csv_fields WHERE kind = 4) AS text_positions
        FROM csv_lines)
),
labelled AS (
    SELECT c.f, [if(regexp_matches(field, '[.].*[1-9]'), NULL, try_cast(field AS BIGINT)) FOR field IN c.f] AS whole,
        CASE WHEN p.v IS NULL THEN 'I' WHEN p.v IS DISTINCT FROM c.v THEN 'U' ELSE 'NC' END AS cdc_flag
    FROM comparable c LEFT JOIN comparable p ON p.side = 'prev' AND p.v[1] = c.v[1]
    WHERE c.side = 'curr'
)
SELECT whole[1] AS emp_id, f[2] AS first_name, f[3] AS last_name, f[4] AS dept, f[5] AS role, f[6] AS location,
    whole[7] AS salary, try_cast(f[8] AS DOUBLE) + 0 AS bonus, whole[9] AS age, whole[10] AS years_exp,
    whole[11] AS manager_id, whole[12] AS team_size, try_cast(f[13] AS DOUBLE) + 0 AS rating, f[14] AS status,
    f[15] AS email, cdc_flag
FROM labelled
