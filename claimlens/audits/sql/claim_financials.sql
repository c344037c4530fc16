SELECT deduction_id, COLUMNS(* EXCLUDE (deduction_id))::DOUBLE
FROM (
    SELECT
        deduction_id, deduction_amount, net_loss,
        deduction_amount - recovered_amount AS derived_net_loss,
        deduction_pct,
        round((deduction_amount / nullif(invoice_amount, 0))::DECIMAL(38, 14), 4) AS derived_pct
    FROM $staged_claims
    WHERE derived_net_loss <> net_loss
        OR (derived_pct IS NOT NULL AND derived_pct IS DISTINCT FROM deduction_pct)
)
