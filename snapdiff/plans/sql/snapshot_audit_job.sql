-- Each current employee row, labelled against each of its matches.
SELECT * FROM full_audit WHERE cdc_flag <> 'D'
