SELECT
    promo_id, agreed_allowance_pct, shipments, invoiced,
    invoiced * agreed_allowance_pct AS earned_allowance,
    claims, claimed_amount
FROM fact_promotions AS p, LATERAL (
    SELECT count(*) AS shipments, ifnull(sum(invoice_amount), 0)::DOUBLE AS invoiced
    FROM $staged_shipments AS s
    WHERE s.retailer_id = p.retailer_id AND s.sku_id = p.sku_id
        AND appointment_dt::DATE BETWEEN p.promo_start_date AND p.promo_end_date
), LATERAL (
    SELECT count(*) AS claims, ifnull(sum(deduction_amount), 0)::DOUBLE AS claimed_amount
    FROM $staged_claims AS c
    WHERE c.promo_id = p.promo_id
)
WHERE promo_id IS NOT NULL
