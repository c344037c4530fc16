SELECT DISTINCT * FROM fact_deductions WHERE deduction_id IS NOT NULL
