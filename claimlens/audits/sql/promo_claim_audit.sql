WITH audited AS (
    SELECT
        deduction_id, shipment_id, deduction_amount, cover.*,
        round(s.invoice_amount * allowance_pct::DECIMAL(12, 8), 2) AS allowed_amount
    FROM $staged_claims AS c JOIN $staged_shipments AS s USING (shipment_id), LATERAL (
        SELECT
            count(DISTINCT p.promo_id) AS covering_promos,
            first(p.promo_id ORDER BY agreed_allowance_pct DESC, p.promo_id) AS best_promo_id,
            ifnull(max(agreed_allowance_pct), 0) AS allowance_pct
        FROM fact_promotions AS p
        WHERE p.retailer_id = s.retailer_id AND p.sku_id = s.sku_id
            AND s.appointment_dt::DATE BETWEEN promo_start_date AND promo_end_date
            AND p.promo_id IS NOT NULL AND agreed_allowance_pct IS NOT NULL
    ) AS cover
    WHERE reason_code = 'PROMO-DISCREP'
)
SELECT
    * REPLACE (
        deduction_amount::DOUBLE AS deduction_amount, allowed_amount::DOUBLE AS allowed_amount
    ),
    (greatest(deduction_amount, allowed_amount) - allowed_amount)::DOUBLE AS excess_amount
FROM audited
