-- One version per run of equal rows in consecutive snapshots.
SELECT emp_id, (row_number() OVER (PARTITION BY emp_id ORDER BY valid_from))::INT AS version_no, v.*,
    valid_from, valid_to, valid_to IS NULL AS is_current
FROM roster_versions
