SELECT row_number() OVER (ORDER BY reason_code)::INTEGER AS place, reason_code
FROM fact_deductions
WHERE reason_code IS NOT NULL
GROUP BY reason_code
