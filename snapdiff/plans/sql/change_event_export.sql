-- The images of each inserted, updated or deleted id.
SELECT emp_id, image, cdc_flag, images.* EXCLUDE (emp_id, image, v)
FROM (SELECT 'before' AS image, * FROM clear_prev UNION ALL SELECT 'after', * FROM clear_curr) images
JOIN clear_flags USING (emp_id)
WHERE cdc_flag <> 'NC'
