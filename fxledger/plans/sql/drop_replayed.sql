-- One record per stream position that the raw log does not hold.
SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value, any_value("timestamp") AS "timestamp"
FROM bus_records b
WHERE NOT EXISTS (SELECT 1 FROM raw_log r WHERE r.topic = b.topic AND r."partition" = b."partition" AND r."offset" = b."offset")
GROUP BY topic, "partition", "offset"
