SELECT * FROM fact_deductions WHERE deduction_id IS NOT NULL AND deduction_amount > 0
