SELECT
    row_number() OVER (ORDER BY sum(total_deduction_amt) DESC, warehouse_name)::INTEGER AS place,
    warehouse_name,
    sum(total_deduction_amt) AS total_ded,
    avg(late_pct) AS late
FROM $warehouse_otif
WHERE warehouse_name IS NOT NULL
GROUP BY warehouse_name
QUALIFY place <= 3
