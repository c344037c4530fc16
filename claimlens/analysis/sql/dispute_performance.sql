SELECT
    retailer_id,
    dispute_priority,
    count(*) AS disputes,
    count(*) FILTER (recovered_amount > 0) AS won,
    count(*) FILTER (recovered_amount = 0) AS lost,
    100 * won / disputes AS win_rate_pct,
    sum(deduction_amount)::DOUBLE AS disputed_amount,
    sum(recovered_amount)::DOUBLE AS recovered_amount,
    quantile_cont(resolution_days, 0.5) AS median_days,
    quantile_cont(resolution_days, 0.9) AS p90_days
FROM $classified_claims
WHERE is_disputed
GROUP BY retailer_id, dispute_priority
