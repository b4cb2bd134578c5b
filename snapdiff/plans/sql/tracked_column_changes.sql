-- The employee audit without age and years_exp, which are positions 8 and 9 of v.
SELECT c.* EXCLUDE (v), CASE
    WHEN p.v IS NULL THEN 'I'
    WHEN p.v[:7] || p.v[10:] IS DISTINCT FROM c.v[:7] || c.v[10:] THEN 'U'
    ELSE 'NC'
END AS cdc_flag
FROM curr c LEFT JOIN prev p USING (emp_id)
