SELECT
    retailer_name, retailer_channel, deduction_aggressiveness, fiscal_quarter,
    deduction_rate_pct, recovery_rate_pct, invalid_rate_pct, leakage_score
FROM $retailer_performance
