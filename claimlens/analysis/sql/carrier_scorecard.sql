SELECT
    carrier_id, fiscal_quarter, carrier_name, on_time_rate AS advertised_rate,
    count(*) AS shipments,
    count(*) FILTER (NOT on_time) AS late_shipments,
    avg(on_time::INTEGER) AS actual_rate,
    avg(minutes_late) FILTER (NOT on_time) AS avg_minutes_late,
    ifnull(sum(penalty) FILTER (NOT on_time), 0)::DOUBLE AS late_penalty_amount
FROM $staged_shipments AS s LEFT JOIN dim_carriers USING (carrier_id), LATERAL (
    SELECT sum(deduction_amount) AS penalty
    FROM $staged_claims AS c
    WHERE c.shipment_id = s.shipment_id AND reason_code = 'OTIF-LATE'
)
GROUP BY ALL
