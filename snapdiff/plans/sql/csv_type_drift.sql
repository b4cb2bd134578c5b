-- The widest kind of field in each exported column.
SELECT column_name,
    ['empty', 'integer', 'decimal', 'text'][max(if(side = 'prev', kind, 1))] AS prev_type,
    ['empty', 'integer', 'decimal', 'text'][max(if(side = 'curr', kind, 1))] AS curr_type,
    ['empty', 'integer', 'decimal', 'text'][max(coalesce(kind, 1))] AS common_type,
    count(*) FILTER (kind = 4) AS text_fields
FROM csv_columns LEFT JOIN csv_fields USING (position, column_name)
GROUP BY column_name
