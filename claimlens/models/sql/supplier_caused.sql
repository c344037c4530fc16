SELECT deduction_id, is_valid, reason_code, supplier_caused FROM $classified_claims
