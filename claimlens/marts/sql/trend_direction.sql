SELECT fiscal_quarter, gross_deductions, trend_direction FROM $executive_kpis
