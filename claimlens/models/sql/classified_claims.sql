-- The staged claims with the classifications that need no shipment.
SELECT
    *,
    (is_valid AND reason_code IN ('ASN-MISSING', 'LABEL-NONCOMP', 'SHORT-SHIP')) IS TRUE
        AS supplier_caused,
    CASE
        WHEN is_disputed AND recovered_amount >= 0 THEN if(recovered_amount = 0, 'lost', 'won')
        WHEN NOT (is_disputed OR is_valid) THEN 'not_disputed'
        ELSE 'accepted'
    END AS dispute_outcome,
    if(
        is_invalid,
        if(deduction_amount >= 1000, 'P1_high', if(deduction_amount >= 400, 'P2_medium', 'P3_low')),
        NULL
    ) AS dispute_priority,
    ifnull(cause, 'Other') AS root_cause_bucket
FROM $staged_claims
LEFT JOIN (
    SELECT cause, unnest(codes) AS reason_code
    FROM (
        -- Reason codes by root cause.
        VALUES
            ('OTIF', ['OTIF-LATE', 'OTIF-INFULL']),
            ('Compliance', ['ASN-MISSING', 'EDI-ERROR', 'LABEL-NONCOMP']),
            ('Fulfillment', ['SHORT-SHIP', 'DAMAGE']),
            ('Promotional', ['PROMO-DISCREP'])
    ) AS causes (cause, codes)
) USING (reason_code)
