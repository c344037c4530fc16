WITH claims AS $staged_claims, shipments AS $staged_shipments
SELECT
    'staging' AS layer,
    'stage_deductions' AS model,
    count(*) AS row_count,
    ifnull(sum(deduction_amount), 0)::DOUBLE AS amount
FROM claims
UNION ALL
SELECT 'staging', 'stage_shipments', count(*), ifnull(sum(invoice_amount), 0) FROM shipments
UNION ALL
SELECT
    'intermediate', 'deductions_enriched', count(*),
    ifnull(sum(deduction_amount::DECIMAL(18, 2)), 0)
FROM $deductions_enriched
UNION ALL
-- The marts, with the staged facts standing in for the source tables.
SELECT 'mart', replace(mart, 'exec_kpis', 'executive_kpis'), row_count, gross_amount
FROM (
    WITH fact_deductions AS (FROM claims), fact_shipments AS (FROM shipments)
    SELECT * FROM $materialize_marts
)
