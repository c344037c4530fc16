WITH totals AS (
    SELECT
        retailer_id,
        reason_code,
        count(*) FILTER (NOT is_disputed) AS open_claims,
        sum(deduction_amount) FILTER (NOT is_disputed)::DOUBLE AS open_amount,
        sum(deduction_amount) FILTER (is_disputed) AS disputed,
        sum(recovered_amount) FILTER (is_disputed) AS back
    FROM $staged_claims
    WHERE is_invalid
    GROUP BY ALL
)
SELECT
    * EXCLUDE (disputed, back),
    if(disputed > 0, back / disputed, sum(back) OVER () / nullif(sum(disputed) OVER (), 0))
        AS recovery_yield,
    if(disputed > 0, 'own', 'overall') AS yield_basis,
    open_amount * recovery_yield AS expected_recovery
FROM totals
QUALIFY open_claims > 0
