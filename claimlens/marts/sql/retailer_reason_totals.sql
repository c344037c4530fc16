SELECT
    retailer_name, reason_code, reason_description, fiscal_quarter, claims, invalid_claims,
    COLUMNS('gross_sum|invalid_sum')::DOUBLE
FROM $claim_totals
WHERE grain = 'retailer and reason'
