SELECT * EXCLUDE (is_real) FROM anchor_rows WHERE is_real
