SELECT
    deduction_id, shipment_id, reason_code, deduction_amount::DOUBLE AS deduction_amount, is_valid,
    CASE reason_code
        WHEN 'OTIF-LATE' THEN on_time = false AND dock_delay_hours < 2
        WHEN 'OTIF-INFULL' THEN delivered_in_full = false
        WHEN 'ASN-MISSING' THEN asn_submitted = false
        WHEN 'LABEL-NONCOMP' THEN label_compliant = false
        WHEN 'SHORT-SHIP' THEN fill_rate < 1
    END AS evidence_valid,
    evidence_valid = is_valid AS agrees
FROM $staged_claims LEFT JOIN $staged_shipments USING (shipment_id)
