WITH shares (reason_code, share) AS (
    VALUES
        ('OTIF-LATE', 0.04), ('OTIF-INFULL', 0.03), ('ASN-MISSING', 0.02), ('LABEL-NONCOMP', 0.015),
        ('EDI-ERROR', 0.01), ('SHORT-SHIP', 0.05), ('DAMAGE', 0.04), ('PROMO-DISCREP', 0.08)
),
multipliers (deduction_aggressiveness, multiplier) AS (
    VALUES ('low', 0.8), ('medium', 1.0), ('high', 1.3), ('very_high', 1.6)
),
limited AS (
    SELECT
        *,
        if(invoice_amount > 0, round(invoice_amount::DECIMAL(24, 2) * share * multiplier, 2), NULL)
            AS limit_amount
    FROM $staged_claims
    LEFT JOIN dim_retailers USING (retailer_id)
    LEFT JOIN shares USING (reason_code)
    LEFT JOIN multipliers USING (deduction_aggressiveness)
)
SELECT
    retailer_id,
    reason_code,
    (share * multiplier)::DOUBLE AS ceiling_rate,
    count(*) AS claims,
    count(limit_amount) AS checked_claims,
    sum(deduction_amount) FILTER (limit_amount NOTNULL)
        / sum(invoice_amount) FILTER (limit_amount NOTNULL) AS charged_rate,
    count(*) FILTER (deduction_amount > limit_amount) AS over_claims,
    sum(greatest(deduction_amount - limit_amount, 0))::DOUBLE AS excess_amount
FROM limited
GROUP BY ALL
