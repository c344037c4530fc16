SELECT
    row_number() OVER (ORDER BY avg(count_qoq_change) DESC, reason_code)::INTEGER AS place,
    reason_code,
    avg(count_qoq_change) AS avg_count_change
FROM $reason_code_analysis
WHERE reason_code IS NOT NULL AND count_qoq_change IS NOT NULL
GROUP BY reason_code
QUALIFY place <= 3
