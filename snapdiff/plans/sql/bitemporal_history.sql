-- What every day saw, reduced to the days on which a record's end moved.
WITH seen AS (
    SELECT record_id, day, lead(changed_at) OVER (PARTITION BY emp_id, day ORDER BY n) AS valid_to
    FROM records JOIN (SELECT DISTINCT batch_date AS day FROM records) ON batch_date <= day
),
moves AS (
    SELECT * FROM seen
    WINDOW by_record AS (PARTITION BY record_id ORDER BY day)
    QUALIFY row_number() OVER by_record = 1 OR lag(valid_to) OVER by_record IS DISTINCT FROM valid_to
)
SELECT r.* EXCLUDE (batch_date, changed_at, is_deleted, v, n), changed_at AS valid_from, valid_to,
    day AS known_from, lead(day) OVER (PARTITION BY record_id ORDER BY day) AS known_to
FROM records r JOIN moves USING (record_id)
WHERE NOT is_deleted
