SELECT
    row_number() OVER (
        ORDER BY is_anomaly DESC, abs(amount_zscore) DESC, abs(count_zscore) DESC,
            retailer_name, reason_code, reason_description, fiscal_quarter
    ) AS place,
    *
FROM $anomaly_flags
