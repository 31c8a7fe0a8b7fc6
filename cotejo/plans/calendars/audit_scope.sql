-- The audit plan for the dates of the time dimension.
SELECT * FROM audit_plan WHERE run_date IN (SELECT fecha FROM tiempo)
