SELECT * EXCLUDE (with_lookback) FROM merged_fact WHERE NOT with_lookback
