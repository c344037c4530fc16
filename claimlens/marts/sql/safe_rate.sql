SELECT * EXCLUDE (leakage_score) FROM $leakage_score
