SELECT
    row_number() OVER (ORDER BY total_deduction_amt DESC, warehouse_name, region)::INTEGER AS place,
    *
FROM (
    SELECT
        warehouse_name,
        region,
        sum(total_deduction_amt) AS total_deduction_amt,
        sum(invalid_deduction_amt) AS invalid_deduction_amt,
        avg(late_pct) AS late_pct,
        avg(short_pct) AS short_pct,
        avg(deductions_per_shipment) AS deductions_per_shipment
    FROM $warehouse_otif
    WHERE warehouse_name IS NOT NULL AND region IS NOT NULL
    GROUP BY ALL
)
