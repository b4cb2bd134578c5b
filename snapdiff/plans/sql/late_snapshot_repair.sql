-- The history of all snapshots against one built afresh without the second-latest.
WITH on_time AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY n) AS place FROM dates WHERE n <> (SELECT max(n) - 1 FROM dates)
),
runs AS (
    SELECT emp_id, min(snapshot_date) AS valid_from, max(place) AS last_place
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY emp_id, v ORDER BY place) AS run
        FROM roster JOIN on_time USING (snapshot_date))
    GROUP BY emp_id, v, run
),
old_versions AS (SELECT runs.*, snapshot_date AS valid_to FROM runs LEFT JOIN on_time ON place = last_place + 1)
SELECT emp_id, valid_from, CASE WHEN o.last_place IS NULL THEN 'I' WHEN n.v IS NULL THEN 'D' ELSE 'U' END AS cdc_flag,
    o.valid_to AS old_valid_to, n.valid_to AS new_valid_to
FROM old_versions o FULL JOIN roster_versions n USING (emp_id, valid_from)
WHERE cdc_flag <> 'U' OR o.valid_to IS DISTINCT FROM n.valid_to
