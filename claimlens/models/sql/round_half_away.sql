SELECT
    deduction_id, deduction_amount, deduction_pct,
    round(deduction_amount::DECIMAL(26, 8), 2)::DOUBLE AS staged_deduction_amount,
    round(deduction_pct::DECIMAL(26, 8), 4)::DOUBLE AS staged_deduction_pct
FROM fact_deductions
