SELECT fiscal_quarter, COLUMNS('claims|disputes'), COLUMNS('_sum')::DOUBLE
FROM $claim_totals
WHERE grain = 'quarter'
