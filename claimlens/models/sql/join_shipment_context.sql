SELECT
    shipment_id, deduction_id, shipment_on_time, fill_rate, dock_delay_hours,
    asn_submitted, label_compliant, minutes_late
FROM $deductions_enriched
