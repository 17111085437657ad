-- The fact that the scheduled job stores, with both lookbacks.
SELECT * EXCLUDE (with_lookback) FROM merged_fact WHERE with_lookback
