SELECT
    warehouse_id,
    fiscal_quarter,
    count(*) AS shipments,
    sum(greatest(cases_ordered - cases_shipped, 0))::BIGINT AS cases_not_loaded,
    sum(greatest(cases_shipped - cases_received, 0))::BIGINT AS cases_lost,
    sum(n)::BIGINT AS claims,
    sum(amount)::DOUBLE AS claimed_amount,
    sum(if(shortage_cases <= 0, n, 0))::BIGINT AS unsupported_claims,
    sum(if(shortage_cases <= 0, amount, 0))::DOUBLE AS unsupported_amount
FROM $staged_shipments AS s, LATERAL (
    SELECT count(*) AS n, ifnull(sum(deduction_amount), 0) AS amount
    FROM $staged_claims AS c
    WHERE c.shipment_id = s.shipment_id AND reason_code = 'SHORT-SHIP'
)
GROUP BY ALL
