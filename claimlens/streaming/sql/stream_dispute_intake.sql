SELECT
    deduction_id, shipment_id, retailer_id, retailer_name, deduction_date, reason_code,
    deduction_amount::DOUBLE AS deduction_amount, dispute_priority
FROM $classified_claims LEFT JOIN dim_retailers USING (retailer_id)
WHERE is_invalid AND NOT is_disputed
