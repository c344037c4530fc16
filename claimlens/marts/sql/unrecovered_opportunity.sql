SELECT fiscal_quarter, invalid_deductions, recovered, unrecovered_opportunity FROM $executive_kpis
