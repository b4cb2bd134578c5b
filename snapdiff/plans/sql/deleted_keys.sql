-- The id of each previous employee row without a match.
SELECT emp_id, cdc_flag FROM full_audit WHERE cdc_flag = 'D'
