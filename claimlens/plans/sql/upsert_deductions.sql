SELECT * FROM fact_deductions ANTI JOIN deduction_revisions USING (deduction_id)
UNION ALL BY NAME
SELECT * EXCLUDE (revised_at) FROM $winning_revisions
