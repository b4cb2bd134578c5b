-- The old and the new text of each changed cell.
SELECT emp_id, column_name, coalesce(o.printed, old_text) AS old_value, coalesce(n.printed, new_text) AS new_value
FROM changed_cells
LEFT JOIN rating_texts o ON o.plain = if(column_name = 'rating', old_text, NULL)
LEFT JOIN rating_texts n ON n.plain = if(column_name = 'rating', new_text, NULL)
