SELECT
    deduction_id, revision_id, revised_at, retailer_id, deduction_amount, recovered_amount,
    CASE
        WHEN is_disputed AND recovered_amount < 0 THEN 'accepted'
        WHEN is_disputed THEN if(recovered_amount > 0, 'won', 'lost')
        ELSE if(NOT (is_disputed OR is_valid), 'not_disputed', 'accepted')
    END AS dispute_outcome
FROM $winning_revisions
WHERE deduction_amount > 0
