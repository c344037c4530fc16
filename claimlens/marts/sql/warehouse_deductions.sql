SELECT warehouse_id, fiscal_quarter, claims, priced_claims, COLUMNS('gross_sum|invalid_sum')::DOUBLE
FROM $claim_totals
WHERE grain = 'warehouse'
