SELECT
    fiscal_quarter,
    count(DISTINCT shipment_id) AS shipments_with_deductions,
    count(*) AS total_deductions,
    count(nullif(is_disputed, false)) AS disputed_count
FROM fact_deductions
GROUP BY ALL
