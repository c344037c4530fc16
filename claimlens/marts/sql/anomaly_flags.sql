SELECT retailer_name, reason_code, reason_description, fiscal_quarter, COLUMNS('zscore|anomaly')
FROM $deduction_anomalies
