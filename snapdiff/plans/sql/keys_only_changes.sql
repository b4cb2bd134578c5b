-- The access grants, labelled on all their columns.
SELECT * FROM grant_audit
