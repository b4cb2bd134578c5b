-- Ids per kind of change, with subtotals.
WITH placed AS (
    SELECT dept, location, cdc_flag FROM clear_flags JOIN clear_curr USING (emp_id)
    UNION ALL
    SELECT dept, location, cdc_flag FROM clear_flags JOIN clear_prev USING (emp_id) WHERE cdc_flag = 'D'
)
SELECT (2 - grouping(dept) - grouping(location))::INT AS level, dept, location,
    count(*) FILTER (cdc_flag = 'I') AS inserted, count(*) FILTER (cdc_flag = 'U') AS updated,
    count(*) FILTER (cdc_flag = 'D') AS deleted, count(*) FILTER (cdc_flag = 'NC') AS unchanged,
    (inserted + updated + deleted) / count(*) AS change_rate
FROM placed GROUP BY ROLLUP (dept, location) HAVING count(*) > 0
