SELECT
    deduction_id, shipment_id, reason_code, deduction_amount::DOUBLE AS deduction_amount,
    (deduction_date - appointment_dt::DATE)::INTEGER AS days_after,
    on_time, minutes_late, dock_delay_hours::DOUBLE AS dock_delay_hours,
    (is_invalid AND dock_delay_hours >= 2) IS TRUE AS retailer_caused
FROM $staged_claims JOIN $staged_shipments USING (shipment_id)
WHERE reason_code IN ('OTIF-LATE', 'OTIF-INFULL') AND days_after BETWEEN 0 AND 45
