SELECT
    deduction_id, shipment_id, s.retailer_id, s.warehouse_id, s.sku_id, s.carrier_id,
    s.invoice_amount::DOUBLE AS invoice_amount, s.fiscal_quarter, s.fiscal_month,
    concat_ws(
        ',',
        if(c.retailer_id IS DISTINCT FROM s.retailer_id, 'retailer_id', NULL),
        if(c.warehouse_id IS DISTINCT FROM s.warehouse_id, 'warehouse_id', NULL),
        if(c.sku_id IS DISTINCT FROM s.sku_id, 'sku_id', NULL),
        if(c.carrier_id IS DISTINCT FROM s.carrier_id, 'carrier_id', NULL),
        if(c.invoice_amount IS DISTINCT FROM s.invoice_amount, 'invoice_amount', NULL),
        if(c.fiscal_quarter IS DISTINCT FROM s.fiscal_quarter, 'fiscal_quarter', NULL),
        if(c.fiscal_month IS DISTINCT FROM s.fiscal_month, 'fiscal_month', NULL)
    ) AS changed_columns
FROM $staged_claims AS c JOIN $staged_shipments AS s USING (shipment_id)
WHERE changed_columns <> ''
