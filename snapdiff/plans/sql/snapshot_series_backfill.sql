-- Every roster snapshot against the one before it.
SELECT * FROM roster_audit
