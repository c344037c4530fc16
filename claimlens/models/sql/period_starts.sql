SELECT deduction_id, deduction_date, month_start, quarter_start FROM $staged_claims
