-- The audit of two full snapshots.
SELECT * FROM full_audit
