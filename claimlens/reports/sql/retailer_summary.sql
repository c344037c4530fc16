SELECT row_number() OVER (ORDER BY gross_deduction_amt DESC, retailer_name)::INTEGER AS place, *
FROM (
    SELECT
        retailer_name,
        ifnull(sum(gross_deduction_amt), 0) AS gross_deduction_amt,
        ifnull(sum(invalid_deduction_amt), 0) AS invalid_deduction_amt,
        sum(recovered_amt) AS recovered_amt,
        avg(invalid_rate_pct) AS invalid_rate_pct,
        avg(recovery_rate_pct) AS recovery_rate_pct,
        avg(leakage_score) AS leakage_score
    FROM $retailer_performance
    WHERE retailer_name IS NOT NULL
    GROUP BY ALL
)
