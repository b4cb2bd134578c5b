-- The ids whose spelled-out chains of managers differ.
SELECT emp_id, len(p.chain)::INT AS prev_depth, len(c.chain)::INT AS curr_depth,
    p.chain[-1] AS prev_top, c.chain[-1] AS curr_top,
    list_position([step[1] IS DISTINCT FROM step[2] FOR step IN list_zip(p.chain, c.chain)], true)::INT
        AS first_difference
FROM chains p JOIN chains c USING (emp_id)
WHERE p.side = 'prev' AND c.side = 'curr' AND p.chain <> c.chain
