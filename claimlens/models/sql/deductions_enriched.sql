SELECT
    claim.deduction_id, claim.shipment_id, deduction_date, reason_code, reason_description,
    deduction_amount::DOUBLE AS deduction_amount,
    claim.invoice_amount::DOUBLE AS invoice_amount,
    deduction_pct::DOUBLE AS deduction_pct,
    recovered_amount::DOUBLE AS recovered_amount,
    net_loss::DOUBLE AS net_loss,
    is_valid, is_invalid, is_disputed, resolution_days, promo_id,
    claim.fiscal_quarter, claim.fiscal_month,
    retailer_name, channel AS retailer_channel, otif_threshold, deduction_aggressiveness,
    warehouse_name, region AS warehouse_region, capacity_tier AS warehouse_tier,
    sku_name, category AS product_category, brand,
    carrier_name, on_time_rate AS carrier_on_time_rate, tier AS carrier_tier,
    on_time AS shipment_on_time,
    fill_rate::DOUBLE AS fill_rate,
    dock_delay_hours::DOUBLE AS dock_delay_hours,
    asn_submitted, label_compliant, minutes_late,
    (
        is_invalid AND if(
            root_cause_bucket = 'OTIF',
            dock_delay_hours >= 2,
            reason_code IN ('EDI-ERROR', 'PROMO-DISCREP')
        )
    ) IS TRUE AS retailer_caused,
    supplier_caused, dispute_outcome, dispute_priority, root_cause_bucket
FROM $classified_claims AS claim
LEFT JOIN dim_retailers USING (retailer_id)
LEFT JOIN dim_warehouses USING (warehouse_id)
LEFT JOIN dim_products USING (sku_id)
LEFT JOIN dim_carriers USING (carrier_id)
LEFT JOIN $staged_shipments AS shipment USING (shipment_id)
