SELECT * FROM fact_shipments WHERE shipment_id IS NOT NULL
