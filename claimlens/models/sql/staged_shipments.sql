-- The staged shipments without their load time. Rounded figures are decimal.
SELECT
    * REPLACE (
        round(invoice_amount::DECIMAL(26, 8), 2) AS invoice_amount,
        round(dock_delay_hours::DECIMAL(26, 8), 2) AS dock_delay_hours,
        round(fill_rate::DECIMAL(26, 8), 4) AS fill_rate
    ),
    round(100 * fill_rate::DECIMAL(26, 8), 2) AS fill_rate_pct,
    date_diff('minute', appointment_dt, arrival_dt) AS minutes_late,
    cases_ordered - cases_received AS shortage_cases,
    date_trunc('month', appointment_dt)::DATE AS ship_month_start,
    date_trunc('quarter', appointment_dt)::DATE AS ship_quarter_start
FROM $shipment_guard
