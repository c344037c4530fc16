SELECT
    shipment_id, cases_ordered, cases_received, shortage_cases,
    fill_rate_pct::DOUBLE AS fill_rate_pct
FROM $staged_shipments
