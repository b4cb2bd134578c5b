-- The current row of each matching pair that is equal.
SELECT * FROM full_audit WHERE cdc_flag = 'NC'
