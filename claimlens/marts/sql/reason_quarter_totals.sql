SELECT
    reason_code, reason_description, fiscal_quarter,
    claims AS total,
    invalid_claims AS invalid_count,
    gross_sum::DOUBLE AS total_amount,
    invalid_sum::DOUBLE AS invalid_amount,
    invalid_rate::DOUBLE AS invalid_rate_pct,
    mean_claim AS avg_deduction
FROM $claim_figures
WHERE grain = 'reason'
