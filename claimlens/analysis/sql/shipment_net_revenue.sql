SELECT
    shipment_id, retailer_id, invoice_amount::DOUBLE AS invoice_amount, claims,
    gross::DOUBLE AS gross_amount,
    back::DOUBLE AS recovered_amount,
    (invoice_amount - gross + back)::DOUBLE AS net_revenue,
    gross > invoice_amount AS over_deducted,
    reason_codes
FROM $staged_shipments AS s, LATERAL (
    SELECT
        count(*) AS claims,
        ifnull(sum(deduction_amount), 0) AS gross,
        ifnull(sum(recovered_amount), 0) AS back,
        string_agg(DISTINCT reason_code, ',' ORDER BY reason_code) AS reason_codes
    FROM $staged_claims AS c
    WHERE c.shipment_id = s.shipment_id
)
