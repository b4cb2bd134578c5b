-- The holders of each value of each column and pair of columns. A single column is paired with itself.
WITH named AS (
    SELECT 1 AS position, 'emp_id' AS column_name UNION ALL SELECT position + 1, column_name FROM value_columns
),
candidates AS (
    SELECT a.position AS i, b.position AS j,
        if(i = j, a.column_name, a.column_name || ',' || b.column_name) AS key_columns
    FROM named a JOIN named b ON a.position <= b.position
),
distinct_rows AS (
    SELECT DISTINCT is_prev, [emp_id::TEXT] || v[:11] || [if(rating = 0, '0.0', v[12])] || v[13:] AS cells
    FROM (SELECT *, true AS is_prev FROM prev UNION ALL SELECT *, false FROM curr)
),
holders AS (
    SELECT key_columns, cells[i] AS x, cells[j] AS y,
        count(*) FILTER (is_prev) AS in_prev, count(*) FILTER (NOT is_prev) AS in_curr
    FROM candidates, distinct_rows GROUP BY ALL
),
figures AS (
    SELECT key_columns, i < j AS is_pair,
        coalesce(sum(in_prev + in_curr) FILTER (x || y IS NULL), 0)::BIGINT AS null_rows,
        coalesce(sum(if(in_prev > 1, in_prev, 0) + if(in_curr > 1, in_curr, 0)) FILTER (x || y IS NOT NULL), 0)::BIGINT
            AS ambiguous_rows,
        count(*) FILTER (x || y IS NOT NULL AND in_prev = 1 AND in_curr = 1) AS matched_keys
    FROM candidates LEFT JOIN holders USING (key_columns) GROUP BY ALL
)
SELECT * EXCLUDE (is_pair), (row_number() OVER (ORDER BY matched_keys DESC, is_pair, key_columns))::INT AS key_rank
FROM figures
