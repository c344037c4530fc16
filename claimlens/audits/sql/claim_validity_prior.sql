SELECT
    deduction_id, retailer_id, reason_code,
    CASE
        WHEN code NOT IN ('OTIF-LATE', 'OTIF-INFULL', 'ASN-MISSING', 'LABEL-NONCOMP', 'SHORT-SHIP')
            AND typically_valid / multiplier IS NOT NULL
        THEN least(typically_valid / multiplier, 1)
    END AS valid_probability
FROM $staged_claims
LEFT JOIN dim_reason_codes ON code = reason_code
LEFT JOIN dim_retailers USING (retailer_id)
LEFT JOIN (
    -- How much more often than warranted a retailer deducts.
    VALUES ('low', 0.8), ('medium', 1.0), ('high', 1.3), ('very_high', 1.6)
) AS levels (deduction_aggressiveness, multiplier) USING (deduction_aggressiveness)
