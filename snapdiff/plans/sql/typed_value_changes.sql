-- The profile audit, with the columns that differ.
SELECT emp_id, CASE WHEN NOT matched THEN 'I' WHEN changed <> '' THEN 'U' ELSE 'NC' END AS cdc_flag,
    if(cdc_flag = 'U', changed, NULL) AS changed_columns
FROM profile_pairs
