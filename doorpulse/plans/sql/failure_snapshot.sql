SELECT * EXCLUDE (cutoff_time) FROM ${labeled_daily_snapshots} WHERE cutoff_time = TIMESTAMP '2025-01-01 23:59:59'
