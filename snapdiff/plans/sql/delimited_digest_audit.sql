-- The employee audit in which rows are equal if their delimited texts are.
SELECT c.* EXCLUDE (v), CASE
    WHEN p.v IS NULL THEN 'I'
    WHEN array_to_string([coalesce(field, '__NULL__') FOR field IN p.v], '|')
        = array_to_string([coalesce(field, '__NULL__') FOR field IN c.v], '|') THEN 'NC'
    ELSE 'U'
END AS cdc_flag
FROM curr c LEFT JOIN prev p USING (emp_id)
