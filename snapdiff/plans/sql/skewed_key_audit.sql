-- Every save in the feed against the previous employees.
SELECT * EXCLUDE (batch_date) FROM save_audit
