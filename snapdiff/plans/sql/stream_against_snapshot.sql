-- Each distinct record against the previous employees.
SELECT record_id, emp_id, CASE
    WHEN NOT EXISTS (FROM prev p WHERE p.emp_id = r.emp_id) THEN if(is_deleted, 'NC', 'I')
    WHEN is_deleted THEN 'D'
    WHEN EXISTS (FROM prev p WHERE p.emp_id = r.emp_id AND p.v IS NOT DISTINCT FROM r.v) THEN 'NC'
    ELSE 'U'
END AS cdc_flag
FROM (SELECT DISTINCT record_id, emp_id, is_deleted, v FROM feed) r
