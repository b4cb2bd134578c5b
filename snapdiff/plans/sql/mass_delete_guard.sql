-- Each snapshot against the last one that deleted at most a fifth of its own base.
WITH RECURSIVE sizes AS (SELECT n, snapshot_date, count(*) AS ids FROM roster GROUP BY ALL),
overlap AS (
    SELECT p.n AS base, c.n, count(*) AS shared, count(*) FILTER (p.v IS DISTINCT FROM c.v) AS updated
    FROM roster p JOIN roster c ON p.emp_id = c.emp_id AND p.n < c.n GROUP BY ALL
),
verdicts AS (
    SELECT n, n AS next_base, snapshot_date, NULL::DATE AS base_date, ids AS inserted, 0::BIGINT AS updated,
        0::BIGINT AS deleted, true AS accepted
    FROM sizes WHERE n = 1
    UNION ALL
    SELECT c.n, if(fine, c.n, p.n), c.snapshot_date, p.snapshot_date, c.ids - kept, coalesce(o.updated, 0),
        p.ids - kept, fine
    FROM verdicts v JOIN sizes c ON c.n = v.n + 1 JOIN sizes p ON p.n = v.next_base
    LEFT JOIN overlap o ON o.base = p.n AND o.n = c.n,
    LATERAL (SELECT coalesce(o.shared, 0) AS kept, 5 * (p.ids - kept) <= p.ids AS fine)
)
SELECT * EXCLUDE (n, next_base) FROM verdicts
