-- The current employee rows without a match.
SELECT * FROM full_audit WHERE cdc_flag = 'I'
