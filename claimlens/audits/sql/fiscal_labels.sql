SELECT
    shipment_id, appointment_dt, invoice_amount::DOUBLE AS invoice_amount,
    fiscal_quarter, fiscal_month,
    format('FY{}Q{}', year(appointment_dt), quarter(appointment_dt)) AS derived_quarter,
    strftime(appointment_dt, '%Y-%m') AS derived_month
FROM $staged_shipments
WHERE appointment_dt IS NOT NULL
    AND (fiscal_quarter = derived_quarter AND fiscal_month = derived_month) IS NOT TRUE
