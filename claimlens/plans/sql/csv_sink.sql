SELECT * FROM fact_deductions
