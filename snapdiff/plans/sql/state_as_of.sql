-- The previous employees with the records saved before 2025-06-06 applied.
WITH applied AS (
    SELECT * FROM records WHERE changed_at < TIMESTAMP '2025-06-06' QUALIFY n = max(n) OVER (PARTITION BY emp_id)
)
SELECT *, NULL::BIGINT AS record_id, false AS known_later FROM employees_prev ANTI JOIN applied USING (emp_id)
UNION ALL BY NAME
SELECT * EXCLUDE (batch_date, changed_at, is_deleted, v, n), batch_date >= DATE '2025-06-06' AS known_later
FROM applied WHERE NOT is_deleted
