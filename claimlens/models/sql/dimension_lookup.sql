SELECT deduction_id, retailer_id, retailer_name
FROM fact_deductions LEFT JOIN dim_retailers USING (retailer_id)
