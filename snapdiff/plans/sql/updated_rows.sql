-- The current row of each matching pair that differs.
SELECT * FROM full_audit WHERE cdc_flag = 'U'
