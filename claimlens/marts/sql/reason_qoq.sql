SELECT reason_code, reason_description, fiscal_quarter, total, prior_qtr_count, count_qoq_change
FROM $reason_code_analysis
