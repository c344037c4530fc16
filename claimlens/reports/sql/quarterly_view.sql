SELECT
    fiscal_quarter, gross_deductions, COLUMNS('_rate_pct'), trend_direction, unrecovered_opportunity
FROM $executive_kpis
