SELECT
    grouping(retailer_channel, warehouse_region, carrier_tier, root_cause_bucket)::INTEGER
        AS rolled_up,
    retailer_channel, warehouse_region, carrier_tier, root_cause_bucket,
    count(*) AS claims,
    count(DISTINCT shipment_id) AS shipments,
    sum(deduction_amount::DECIMAL(18, 2))::DOUBLE AS gross_amount,
    sum(if(is_invalid, deduction_amount, 0)::DECIMAL(18, 2))::DOUBLE AS invalid_amount,
    sum(recovered_amount::DECIMAL(18, 2))::DOUBLE AS recovered_amount
FROM $deductions_enriched
GROUP BY CUBE (retailer_channel, warehouse_region, carrier_tier, root_cause_bucket)
HAVING count(*) > 0
