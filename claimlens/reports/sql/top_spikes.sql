SELECT
    row_number() OVER (ORDER BY flagged.place)::INTEGER AS place,
    retailer_name, reason_code, fiscal_quarter, deduction_count, total_deduction_amount,
    COLUMNS('zscore')
FROM $anomaly_view AS flagged
WHERE anomaly_direction = 'spike'
ORDER BY flagged.place
LIMIT 10
