SELECT shipment_id, appointment_dt, arrival_dt, minutes_late FROM $staged_shipments
