-- The executive mart, with the revised claims standing in for the source table.
WITH revised AS $upsert_deductions
SELECT * FROM (WITH fact_deductions AS (FROM revised) SELECT * FROM $executive_kpis)
