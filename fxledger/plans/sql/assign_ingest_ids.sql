-- Ingest ids after the raw log's highest id, in position order.
WITH n AS (
    SELECT DISTINCT topic, "partition", "offset" FROM bus_records b
    WHERE NOT EXISTS (SELECT 1 FROM raw_log r WHERE r.topic = b.topic AND r."partition" = b."partition" AND r."offset" = b."offset")
)
SELECT topic, "partition", "offset",
       (SELECT coalesce(max(id), 0) FROM raw_log) + row_number() OVER (ORDER BY topic, "partition", "offset") AS id
FROM n
