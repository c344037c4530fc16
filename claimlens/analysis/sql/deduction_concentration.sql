SELECT
    row_number() OVER curve::INTEGER AS place,
    retailer_id,
    gross::DOUBLE AS gross_amount,
    100 * gross / nullif(sum(gross) OVER (), 0) AS share_pct,
    100 * sum(gross) OVER curve / nullif(sum(gross) OVER (), 0) AS cumulative_share_pct,
    ifnull(revenue, 0)::DOUBLE AS invoiced,
    100 * gross / nullif(revenue, 0) AS deduction_rate_pct
FROM (SELECT retailer_id, sum(deduction_amount) AS gross FROM $staged_claims GROUP BY ALL)
LEFT JOIN (SELECT retailer_id, sum(invoice_amount) AS revenue FROM $staged_shipments GROUP BY ALL)
    USING (retailer_id)
WHERE retailer_id IS NOT NULL
WINDOW curve AS (ORDER BY gross DESC, retailer_id)
