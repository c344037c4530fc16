SELECT
    fiscal_quarter,
    claims AS total_deductions,
    invalid_claims AS invalid_count,
    disputed_claims AS disputed_count,
    gross_sum AS gross_deductions,
    invalid_sum AS invalid_deductions,
    recovered_sum AS recovered,
    net_loss_sum AS net_loss,
    dispute_days_sum / settled_disputes AS avg_resolution_days
FROM $quarterly_deductions
