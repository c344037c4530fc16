-- The exact totals of the raw claims at each grain that a mart needs.
SELECT
    CASE
        WHEN grouping(retailer_id) = 0 THEN 'retailer id'
        WHEN grouping(channel) = 0 THEN 'retailer'
        WHEN grouping(warehouse_id) = 0 THEN 'warehouse'
        WHEN grouping(retailer_name) = 0 THEN 'retailer and reason'
        WHEN grouping(reason_code) = 0 THEN 'reason'
        ELSE 'quarter'
    END AS grain,
    retailer_id, retailer_name, channel AS retailer_channel, deduction_aggressiveness,
    warehouse_id, reason_code, reason_description, fiscal_quarter,
    count(*) AS claims,
    count(nullif(is_valid, true)) AS invalid_claims,
    count(nullif(is_disputed, false)) AS disputed_claims,
    count(deduction_amount) AS priced_claims,
    count(if(is_disputed, resolution_days, NULL)) AS settled_disputes,
    sum(deduction_amount::DECIMAL(18, 6)) AS gross_sum,
    sum(if(NOT is_valid, deduction_amount, NULL)::DECIMAL(18, 6)) AS invalid_sum,
    sum(recovered_amount::DECIMAL(18, 6)) AS recovered_sum,
    sum(net_loss::DECIMAL(18, 6)) AS net_loss_sum,
    sum(invoice_amount::DECIMAL(18, 6)) AS cited_invoice_sum,
    sum(if(is_disputed, resolution_days, NULL)::DECIMAL(18, 6)) AS dispute_days_sum
FROM fact_deductions LEFT JOIN dim_retailers USING (retailer_id)
GROUP BY fiscal_quarter, GROUPING SETS (
    (),
    (retailer_id),
    (retailer_name, channel, deduction_aggressiveness),
    (warehouse_id),
    (reason_code, reason_description),
    (retailer_name, reason_code, reason_description)
)
