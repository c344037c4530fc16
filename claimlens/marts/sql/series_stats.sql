SELECT retailer_name, reason_code, reason_description, fiscal_quarter, COLUMNS('_mean|_sd')
FROM $series_points
