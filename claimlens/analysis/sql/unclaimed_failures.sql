WITH failures AS (
    SELECT
        *,
        NOT EXISTS (
            SELECT 1
            FROM $staged_claims AS c
            WHERE c.shipment_id = s.shipment_id AND s.failure = CASE reason_code
                WHEN 'OTIF-LATE' THEN 'late'
                WHEN 'OTIF-INFULL' THEN 'short'
                WHEN 'SHORT-SHIP' THEN 'short'
                WHEN 'ASN-MISSING' THEN 'no_asn'
                WHEN 'LABEL-NONCOMP' THEN 'label'
            END
        ) AS unclaimed
    FROM $staged_shipments UNPIVOT (
        fine FOR failure IN (
            on_time AS late, delivered_in_full AS short, asn_submitted AS no_asn,
            label_compliant AS label
        )
    ) AS s
    WHERE NOT fine
)
SELECT
    retailer_id, fiscal_quarter, failure,
    count(*) AS failed_shipments,
    count(*) FILTER (unclaimed) AS unclaimed_shipments,
    ifnull(sum(invoice_amount) FILTER (unclaimed), 0)::DOUBLE AS unclaimed_invoiced
FROM failures
GROUP BY ALL
