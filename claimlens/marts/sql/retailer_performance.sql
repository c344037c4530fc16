WITH retailers AS (
    SELECT
        *,
        round((100 * gross_sum / nullif(cited_invoice_sum, 0))::DECIMAL(38, 10), 2) AS taken,
        round((100 * ifnull(recovered_sum, 0) / nullif(invalid_sum, 0))::DECIMAL(38, 10), 1) AS back
    FROM $claim_figures
    WHERE grain = 'retailer'
)
SELECT
    retailer_name, retailer_channel, deduction_aggressiveness, fiscal_quarter,
    claims AS total_deductions,
    invalid_claims AS invalid_deductions,
    disputed_claims AS disputed_deductions,
    whole_gross AS gross_deduction_amt,
    whole_invalid AS invalid_deduction_amt,
    ifnull(whole_recovered, 0) AS recovered_amt,
    ifnull(whole_net_loss, 0) AS net_loss_amt,
    invalid_rate::DOUBLE AS invalid_rate_pct,
    taken::DOUBLE AS deduction_rate_pct,
    back::DOUBLE AS recovery_rate_pct,
    mean_days AS avg_resolution_days,
    (invalid_rate - lag(invalid_rate) OVER past)::DOUBLE AS invalid_rate_qoq_pts,
    round(gross_sum - lag(gross_sum) OVER past)::DOUBLE AS deduction_amt_qoq_change,
    round(0.4 * ifnull(taken, 0) + 0.3 * (100 - ifnull(back, 0)) + 0.3 * invalid_rate, 1)::DOUBLE
        AS leakage_score
FROM retailers
WINDOW past AS (
    PARTITION BY retailer_name ORDER BY fiscal_quarter, retailer_channel, deduction_aggressiveness
)
