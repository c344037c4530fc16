SELECT
    deduction_id,
    dim_retailers.* EXCLUDE (retailer_id) RENAME (channel AS retailer_channel),
    dim_warehouses.* EXCLUDE (warehouse_id)
        RENAME (region AS warehouse_region, capacity_tier AS warehouse_tier),
    sku_name, category AS product_category, brand,
    carrier_name, on_time_rate AS carrier_on_time_rate, tier AS carrier_tier
FROM $deduction_guard
LEFT JOIN dim_retailers USING (retailer_id)
LEFT JOIN dim_warehouses USING (warehouse_id)
LEFT JOIN dim_products USING (sku_id)
LEFT JOIN dim_carriers USING (carrier_id)
