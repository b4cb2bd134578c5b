-- The saves of the latest increment against the previous employees.
SELECT * EXCLUDE (batch_date) FROM save_audit WHERE batch_date = (SELECT max(batch_date) FROM employee_feed)
