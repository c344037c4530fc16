WITH published (mart, claims, amount) AS (
    SELECT 'exec_kpis', total_deductions, gross_deductions FROM $executive_kpis
    UNION ALL
    SELECT 'retailer_performance', total_deductions, gross_deduction_amt FROM $retailer_performance
    UNION ALL
    SELECT 'warehouse_otif', total_deductions, total_deduction_amt FROM $warehouse_otif
    UNION ALL
    SELECT 'reason_code_analysis', total, total_amount FROM $reason_code_analysis
    UNION ALL
    SELECT 'deduction_anomalies', deduction_count, total_deduction_amount FROM $deduction_anomalies
)
SELECT
    mart,
    count(claims) AS row_count,
    ifnull(sum(claims), 0)::BIGINT AS claim_count,
    ifnull(sum(amount::DECIMAL(26, 6)), 0)::DOUBLE AS gross_amount
FROM (
    VALUES
        ('exec_kpis'), ('retailer_performance'), ('warehouse_otif'), ('reason_code_analysis'),
        ('deduction_anomalies')
) AS marts (mart)
LEFT JOIN published USING (mart)
GROUP BY mart
