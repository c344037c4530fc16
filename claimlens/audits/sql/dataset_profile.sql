SELECT
    (SELECT count(*) FROM fact_shipments) AS shipments,
    ifnull(sum(claims), 0)::BIGINT AS deductions,
    (SELECT count(*) FROM fact_promotions) AS promotions,
    round(ifnull(sum(gross_sum), 0))::DOUBLE AS total_claimed,
    round(ifnull(sum(invalid_sum), 0))::DOUBLE AS total_recoverable,
    round((100 * sum(invalid_claims) / sum(claims))::DECIMAL(38, 10), 1)::DOUBLE AS invalid_pct
FROM $claim_totals
WHERE grain = 'quarter'
