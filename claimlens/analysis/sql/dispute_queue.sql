SELECT
    retailer_id,
    row_number() OVER queue AS place,
    deduction_id, deduction_date, deduction_amount::DOUBLE AS deduction_amount, dispute_priority,
    deduction_amount > 500 AS high_value,
    sum(deduction_amount) OVER queue::DOUBLE AS cumulative_amount
FROM (
    SELECT DISTINCT retailer_id, deduction_id, deduction_date, deduction_amount, dispute_priority
    FROM $classified_claims
    WHERE is_invalid AND NOT is_disputed
)
WINDOW queue AS (
    PARTITION BY retailer_id ORDER BY deduction_amount DESC, deduction_date NULLS LAST, deduction_id
)
