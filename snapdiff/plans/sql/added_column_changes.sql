-- The profile audit, in which the new desk code counts as null in previous rows.
SELECT emp_id, desk_code,
    CASE WHEN NOT matched THEN 'I' WHEN changed <> '' OR desk_code IS NOT NULL THEN 'U' ELSE 'NC' END AS cdc_flag,
    cdc_flag = 'U' AND changed = '' AS only_added
FROM profile_pairs
