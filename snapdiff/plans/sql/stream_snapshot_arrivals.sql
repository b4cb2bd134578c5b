-- Per roster snapshot, its ids of each kind.
SELECT snapshot_date, count(*) FILTER (cdc_flag = 'I') AS inserted, count(*) FILTER (cdc_flag = 'U') AS updated,
    count(*) FILTER (cdc_flag = 'D') AS deleted, count(*) FILTER (cdc_flag = 'NC') AS unchanged
FROM roster_audit GROUP BY snapshot_date
