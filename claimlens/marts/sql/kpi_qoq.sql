SELECT fiscal_quarter, COLUMNS('_qoq_') FROM $executive_kpis
