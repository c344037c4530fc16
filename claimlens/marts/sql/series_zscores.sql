SELECT * EXCLUDE (is_anomaly, anomaly_direction) FROM $anomaly_flags
