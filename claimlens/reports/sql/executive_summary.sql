SELECT
    *,
    round((100 * gross_deductions / nullif(total_invoiced, 0))::DECIMAL(38, 10), 2)::DOUBLE
        AS deduction_rate_pct,
    round((100 * invalid_count / nullif(total_deductions, 0))::DECIMAL(38, 10), 1)::DOUBLE
        AS invalid_rate_pct
FROM (
    SELECT
        ifnull(sum(total_invoiced), 0) AS total_invoiced,
        ifnull(sum(gross_deductions), 0) AS gross_deductions,
        ifnull(sum(invalid_deductions), 0) AS invalid_deductions,
        ifnull(sum(recovered), 0) AS recovered,
        ifnull(sum(net_loss), 0) AS net_loss,
        ifnull(sum(unrecovered_opportunity), 0) AS unrecovered_opportunity,
        ifnull(sum(total_deductions), 0)::BIGINT AS total_deductions,
        ifnull(sum(invalid_count), 0)::BIGINT AS invalid_count
    FROM $executive_kpis
)
