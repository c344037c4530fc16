SELECT retailer_name, retailer_channel, deduction_aggressiveness, fiscal_quarter, COLUMNS('_qoq_')
FROM $retailer_performance
