SELECT
    *,
    100 * gross_amount / nullif(sum(gross_amount) OVER (PARTITION BY fiscal_quarter), 0)
        AS quarter_share_pct
FROM (
    SELECT
        fiscal_quarter,
        root_cause_bucket,
        if(retailer_caused, 'retailer', if(supplier_caused, 'supplier', 'unassigned')) AS party,
        count(*) AS claims,
        sum(deduction_amount::DECIMAL(18, 2))::DOUBLE AS gross_amount,
        sum(recovered_amount::DECIMAL(18, 2))::DOUBLE AS recovered_amount,
        sum(net_loss::DECIMAL(18, 2))::DOUBLE AS net_loss
    FROM $deductions_enriched
    GROUP BY ALL
)
