SELECT deduction_id, is_valid, reason_code, dock_delay_hours, retailer_caused
FROM $deductions_enriched
