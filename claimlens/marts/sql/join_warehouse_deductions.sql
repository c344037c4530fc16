SELECT
    compliance.*,
    ifnull(claims, 0) AS claims,
    ifnull(priced_claims, 0) AS priced_claims,
    ifnull(gross_sum, 0) AS gross_sum,
    ifnull(invalid_sum, 0) AS invalid_sum
FROM $warehouse_compliance AS compliance
LEFT JOIN $warehouse_deductions USING (warehouse_id, fiscal_quarter)
