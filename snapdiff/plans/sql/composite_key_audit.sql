-- The assignments, labelled on dept and employee.
SELECT * FROM assignment_audit
