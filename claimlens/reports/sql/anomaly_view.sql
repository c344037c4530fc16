SELECT
    row_number() OVER (
        ORDER BY amount_zscore DESC, count_zscore DESC,
            retailer_name, reason_code, reason_description, fiscal_quarter
    ) AS place,
    *
FROM $deduction_anomalies
WHERE is_anomaly
