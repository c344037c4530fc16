SELECT metric, fiscal_quarter, metric_value
FROM $executive_kpis UNPIVOT INCLUDE NULLS (
    metric_value
    FOR metric IN (gross_deductions, invalid_rate_pct, recovery_rate_pct, unrecovered_opportunity)
)
