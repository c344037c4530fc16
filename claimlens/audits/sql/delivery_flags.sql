SELECT
    shipment_id,
    on_time,
    arrival_dt <= appointment_dt AS derived_on_time,
    fill_rate::DOUBLE AS fill_rate,
    round((cases_received / nullif(cases_ordered, 0))::DECIMAL(38, 14), 4)::DOUBLE
        AS derived_fill_rate,
    delivered_in_full,
    cases_received >= cases_ordered AS derived_in_full
FROM $staged_shipments
WHERE ifnull(derived_on_time, on_time) IS DISTINCT FROM on_time
    OR ifnull(derived_fill_rate, fill_rate::DOUBLE) IS DISTINCT FROM fill_rate::DOUBLE
    OR ifnull(derived_in_full, delivered_in_full) IS DISTINCT FROM delivered_in_full
