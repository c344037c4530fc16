WITH ids AS (
    SELECT shipment_id, reason_code, deduction_amount, deduction_id, min(deduction_date) AS taken
    FROM $staged_claims SEMI JOIN fact_shipments USING (shipment_id)
    WHERE reason_code IS NOT NULL
    GROUP BY ALL
)
SELECT
    shipment_id, reason_code, deduction_amount::DOUBLE AS deduction_amount, deduction_id,
    first_value(deduction_id) OVER charge AS original_id,
    (taken - first_value(taken) OVER charge)::INTEGER AS days_after
FROM ids
WINDOW charge AS (
    PARTITION BY shipment_id, reason_code, deduction_amount ORDER BY taken NULLS LAST, deduction_id
)
QUALIFY deduction_id <> original_id
