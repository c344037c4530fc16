SELECT place::INTEGER AS place, retailer_name, reason_code, fiscal_quarter, amount_zscore
FROM $anomaly_ranking
WHERE is_anomaly AND place <= 5
