WITH foreign_keys AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (
        VALUES
            ('fact_deductions', ['shipment_id', 'promo_id', 'reason_code']),
            ('fact_deductions', ['retailer_id', 'warehouse_id', 'sku_id', 'carrier_id']),
            ('fact_shipments', ['retailer_id', 'warehouse_id', 'sku_id', 'carrier_id']),
            ('fact_promotions', ['retailer_id', 'sku_id'])
    ) AS lists (table_name, names)
),
facts AS (
    SELECT 'fact_deductions' AS table_name, * FROM fact_deductions
    UNION ALL BY NAME SELECT 'fact_shipments' AS table_name, * FROM fact_shipments
    UNION ALL BY NAME SELECT 'fact_promotions' AS table_name, * FROM fact_promotions
),
used AS (
    SELECT table_name, column_name, id, true AS is_row
    FROM facts UNPIVOT INCLUDE NULLS (
        id FOR column_name
        IN (shipment_id, promo_id, reason_code, retailer_id, warehouse_id, sku_id, carrier_id)
    )
),
known (column_name, id) AS (
    SELECT 'shipment_id', shipment_id FROM fact_shipments
    UNION SELECT 'promo_id', promo_id FROM fact_promotions
    UNION SELECT 'reason_code', code FROM dim_reason_codes
    UNION SELECT 'retailer_id', retailer_id FROM dim_retailers
    UNION SELECT 'warehouse_id', warehouse_id FROM dim_warehouses
    UNION SELECT 'sku_id', sku_id FROM dim_products
    UNION SELECT 'carrier_id', carrier_id FROM dim_carriers
)
SELECT
    table_name,
    column_name,
    count(is_row) AS total_rows,
    count(is_row) - count(used.id) AS null_rows,
    count(used.id) FILTER (known.id IS NULL) AS orphan_rows,
    count(DISTINCT used.id) FILTER (known.id IS NULL) AS orphan_values
FROM foreign_keys
LEFT JOIN used USING (table_name, column_name)
LEFT JOIN known USING (column_name, id)
GROUP BY ALL
