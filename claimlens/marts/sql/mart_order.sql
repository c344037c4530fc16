SELECT
    row_number() OVER (
        ORDER BY fiscal_quarter, gross_deduction_amt DESC,
            retailer_name, retailer_channel, deduction_aggressiveness
    )::INTEGER AS place,
    retailer_name, retailer_channel, deduction_aggressiveness, fiscal_quarter, gross_deduction_amt
FROM $retailer_performance
