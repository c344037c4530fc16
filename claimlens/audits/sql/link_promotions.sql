SELECT deduction_id, retailer_id, sku_id, reason_code, linked_promo_id, candidates
FROM $staged_claims AS c, LATERAL (
    SELECT min(p.promo_id) AS linked_promo_id, count(DISTINCT p.promo_id) AS candidates
    FROM fact_promotions AS p
    WHERE c.reason_code = 'PROMO-DISCREP' AND p.retailer_id = c.retailer_id AND p.sku_id = c.sku_id
)
