-- The exported lines with a wrong number of fields or a bad number.
SELECT file_id, line_no, side, line, if(len(f) = 15, 'bad_number', 'field_count') AS reason,
    if(len(f) = 15, b.bad_column, NULL) AS bad_column
FROM csv_lines LEFT JOIN csv_bad_numbers b USING (file_id, line_no)
WHERE len(f) <> 15 OR b.bad_column IS NOT NULL
