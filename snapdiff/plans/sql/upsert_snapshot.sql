-- The previous employees after the current ids with one distinct row are merged in.
WITH accepted AS (
    SELECT * EXCLUDE (prev_count, curr_count) FROM variants WHERE emp_id IS NOT NULL AND curr_count > 0
    QUALIFY count(*) OVER (PARTITION BY emp_id) = 1
)
SELECT *, NULL::TEXT AS cdc_flag FROM employees_prev ANTI JOIN accepted USING (emp_id)
UNION ALL BY NAME
SELECT c.* EXCLUDE (v), CASE WHEN p.v IS NULL THEN 'I' WHEN p.v IS DISTINCT FROM c.v THEN 'U' END AS cdc_flag
FROM accepted c LEFT JOIN prev p USING (emp_id)
