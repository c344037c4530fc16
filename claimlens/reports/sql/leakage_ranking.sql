SELECT
    fiscal_quarter, retailer_name, retailer_channel, deduction_aggressiveness, leakage_score,
    rank() OVER (PARTITION BY fiscal_quarter ORDER BY leakage_score DESC)::INTEGER AS quarter_rank,
    rank() OVER (PARTITION BY fiscal_quarter, retailer_channel ORDER BY leakage_score DESC)::INTEGER
        AS channel_rank,
    median(leakage_score) OVER (PARTITION BY fiscal_quarter) AS quarter_median
FROM $retailer_performance
WHERE retailer_name IS NOT NULL AND fiscal_quarter IS NOT NULL
