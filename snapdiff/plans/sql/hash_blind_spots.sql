-- The matching pairs that differ although their delimited texts are equal.
SELECT emp_id, (
    SELECT string_agg(column_name, ',' ORDER BY position)
    FROM value_columns WHERE p.v[position] IS DISTINCT FROM c.v[position]) AS changed_columns
FROM curr c JOIN prev p USING (emp_id)
WHERE p.v IS DISTINCT FROM c.v
    AND array_to_string([coalesce(field, '__NULL__') FOR field IN p.v], '|')
        = array_to_string([coalesce(field, '__NULL__') FOR field IN c.v], '|')
