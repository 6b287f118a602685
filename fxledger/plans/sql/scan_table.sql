-- The raw log, unchanged.
SELECT * FROM raw_log
