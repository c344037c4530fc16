SELECT
    deduction_id, is_valid, is_disputed, recovered_amount::DOUBLE AS recovered_amount,
    dispute_outcome
FROM $classified_claims
