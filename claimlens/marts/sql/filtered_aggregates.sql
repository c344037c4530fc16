SELECT
    retailer_id, fiscal_quarter, invalid_claims, invalid_sum::DOUBLE AS invalid_sum,
    disputed_claims, dispute_days_sum / settled_disputes AS mean_dispute_days
FROM $claim_totals
WHERE grain = 'retailer id'
