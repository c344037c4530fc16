SELECT
    retailer_id, shipment_id,
    count(*) AS claims,
    sum(deduction_amount)::DOUBLE AS open_amount,
    string_agg(DISTINCT deduction_id, ',' ORDER BY deduction_id) AS deduction_ids,
    min(deduction_date) AS first_date,
    CASE
        WHEN max(deduction_amount) >= 1000 THEN 'P1_high'
        WHEN max(deduction_amount) >= 400 THEN 'P2_medium'
        ELSE 'P3_low'
    END AS dispute_priority,
    max(records) AS evidence_rows,
    sum(if(is_refuted, deduction_amount, 0))::DOUBLE AS refuted_amount
FROM (
    SELECT
        claim.retailer_id, shipment_id, deduction_id, deduction_date, reason_code, deduction_amount,
        count(*) AS records,
        bool_and(CASE reason_code
            WHEN 'OTIF-LATE' THEN on_time OR dock_delay_hours >= 2
            WHEN 'OTIF-INFULL' THEN delivered_in_full
            WHEN 'ASN-MISSING' THEN asn_submitted
            WHEN 'LABEL-NONCOMP' THEN label_compliant
            WHEN 'SHORT-SHIP' THEN fill_rate >= 1
        END IS TRUE) AS is_refuted
    FROM (
        SELECT DISTINCT
            retailer_id, shipment_id, deduction_id, deduction_date, reason_code, deduction_amount
        FROM $staged_claims
        WHERE NOT is_valid AND NOT is_disputed AND retailer_id IS NOT NULL
    ) AS claim
    JOIN $staged_shipments USING (shipment_id)
    GROUP BY ALL
)
GROUP BY retailer_id, shipment_id
