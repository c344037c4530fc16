-- The totals with their rounded figures. A quotient is cut to ten places before it is rounded,
-- so that an exact half is not decided by floating-point noise.
SELECT
    *,
    round(gross_sum)::DOUBLE AS whole_gross,
    round(invalid_sum)::DOUBLE AS whole_invalid,
    round(recovered_sum)::DOUBLE AS whole_recovered,
    round(net_loss_sum)::DOUBLE AS whole_net_loss,
    round((100 * invalid_claims / claims)::DECIMAL(38, 10), 1) AS invalid_rate,
    round((gross_sum / priced_claims)::DECIMAL(38, 10))::DOUBLE AS mean_claim,
    round((dispute_days_sum / settled_disputes)::DECIMAL(38, 10))::DOUBLE AS mean_days
FROM $claim_totals
