SELECT
    retailer_id, warehouse_id, sku_id,
    count(*) AS approx_claims,
    sum(count(*)) OVER ()::BIGINT AS total_claims
FROM $staged_claims
WHERE retailer_id IS NOT NULL AND warehouse_id IS NOT NULL AND sku_id IS NOT NULL
GROUP BY retailer_id, warehouse_id, sku_id
QUALIFY approx_claims >= 0.0002 * total_claims
