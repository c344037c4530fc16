SELECT * FROM $quarterly_deductions LEFT JOIN $quarterly_revenue USING (fiscal_quarter)
