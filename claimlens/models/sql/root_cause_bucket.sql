SELECT deduction_id, reason_code, root_cause_bucket FROM $classified_claims
