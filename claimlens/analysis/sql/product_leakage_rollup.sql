SELECT
    CASE grouping(category, brand, sku_id)
        WHEN 0 THEN 'sku' WHEN 1 THEN 'brand' WHEN 3 THEN 'category' ELSE 'total'
    END AS level,
    category, brand, sku_id,
    count(shipment_id) AS shipments,
    ifnull(sum(invoice_amount), 0)::DOUBLE AS invoiced,
    count(deduction_id) AS claims,
    ifnull(sum(deduction_amount), 0)::DOUBLE AS gross_amount,
    ifnull(sum(deduction_amount) FILTER (is_invalid), 0)::DOUBLE AS invalid_amount,
    100 * gross_amount / nullif(invoiced, 0) AS deduction_rate_pct
FROM (
    SELECT sku_id, shipment_id, invoice_amount FROM $staged_shipments
    UNION ALL BY NAME SELECT sku_id, deduction_id, deduction_amount, is_invalid FROM $staged_claims
)
LEFT JOIN dim_products USING (sku_id)
GROUP BY ROLLUP (category, brand, sku_id)
HAVING count(*) > 0
