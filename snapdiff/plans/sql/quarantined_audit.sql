-- One labelled row for each current id that is neither null nor ambiguous.
SELECT * EXCLUDE (v) FROM clear_curr JOIN clear_flags USING (emp_id)
