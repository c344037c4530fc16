SELECT
    c.retailer_id,
    reason_code,
    CASE
        WHEN s.shipment_id IS NULL THEN 'no_shipment'
        WHEN dock_delay_hours >= 2 THEN 'dock_congestion'
        WHEN NOT on_time THEN 'carrier_failure'
        WHEN NOT delivered_in_full THEN 'warehouse_error'
        ELSE 'no_fault_found'
    END AS cause,
    count(*) AS claims,
    sum(deduction_amount)::DOUBLE AS gross_amount,
    sum(if(is_invalid, deduction_amount, 0))::DOUBLE AS invalid_amount,
    avg(dock_delay_hours) AS avg_dock_delay_hrs
FROM $staged_claims AS c LEFT JOIN $staged_shipments AS s ON s.shipment_id = c.shipment_id
WHERE reason_code IN ('OTIF-LATE', 'OTIF-INFULL')
GROUP BY ALL
