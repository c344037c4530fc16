SELECT place, retailer_name, gross_deduction_amt AS gross, invalid_rate_pct AS invalid_rate
FROM $retailer_summary
WHERE place <= 3
