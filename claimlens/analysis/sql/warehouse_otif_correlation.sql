WITH loads AS (
    SELECT
        warehouse_id,
        if(NOT on_time OR NOT delivered_in_full, 1, 0) AS failure,
        (
            SELECT ifnull(sum(deduction_amount), 0)
            FROM $classified_claims AS c
            WHERE c.shipment_id = s.shipment_id AND root_cause_bucket = 'OTIF'
        ) AS penalty
    FROM $staged_shipments AS s
)
SELECT
    warehouse_id,
    count(*) AS shipments,
    sum(failure)::BIGINT AS failed_shipments,
    sum(penalty)::DOUBLE AS otif_amount,
    if(count(DISTINCT failure) > 1 AND count(DISTINCT penalty) > 1, corr(failure, penalty), NULL)
        AS correlation
FROM loads
GROUP BY ALL
