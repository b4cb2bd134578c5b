-- Each roster row whose id's last appearance was not in the snapshot just before.
SELECT c.emp_id, d.snapshot_date AS deleted_on, c.snapshot_date AS returned_on,
    (c.n - p.n - 1)::INT AS snapshots_missed, p.v IS DISTINCT FROM c.v AS changed
FROM roster c ASOF JOIN roster p ON p.emp_id = c.emp_id AND c.n > p.n JOIN dates d ON d.n = p.n + 1
WHERE c.n > p.n + 1
