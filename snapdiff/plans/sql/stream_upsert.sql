-- The previous employees with the whole feed applied.
SELECT *, NULL::BIGINT AS record_id FROM employees_prev ANTI JOIN last_records USING (emp_id)
UNION ALL BY NAME
SELECT * EXCLUDE (batch_date, changed_at, is_deleted, v, n) FROM last_records WHERE NOT is_deleted
