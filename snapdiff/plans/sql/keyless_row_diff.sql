-- The whole rows that the snapshots hold a different number of times.
SELECT * EXCLUDE (v) FROM variants WHERE prev_count <> curr_count
