SELECT row_number() OVER (ORDER BY fiscal_quarter, reason_description)::INTEGER AS place, *
FROM $reason_code_analysis
WHERE reason_code = 'SHORT-SHIP'
