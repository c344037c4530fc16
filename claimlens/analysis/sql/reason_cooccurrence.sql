WITH reasons AS (
    SELECT shipment_id, reason_code, count(*) OVER (PARTITION BY reason_code) AS shipments
    FROM $staged_claims SEMI JOIN fact_shipments USING (shipment_id)
    GROUP BY shipment_id, reason_code
)
SELECT
    a.reason_code AS reason_a,
    b.reason_code AS reason_b,
    a.shipments AS shipments_a,
    b.shipments AS shipments_b,
    count(*) AS shipments_both,
    (SELECT count(DISTINCT shipment_id) FROM fact_shipments) * count(*)
        / (a.shipments * b.shipments) AS lift
FROM reasons AS a JOIN reasons AS b USING (shipment_id)
WHERE a.reason_code < b.reason_code
GROUP BY a.reason_code, b.reason_code, a.shipments, b.shipments
