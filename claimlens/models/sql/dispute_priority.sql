SELECT deduction_id, is_valid, deduction_amount::DOUBLE AS deduction_amount, dispute_priority
FROM $classified_claims
