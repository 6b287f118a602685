-- The raw log after one batch ingest of the stream records.
WITH n AS (
    SELECT * FROM bus_records b
    WHERE NOT EXISTS (SELECT 1 FROM raw_log r WHERE r.topic = b.topic AND r."partition" = b."partition" AND r."offset" = b."offset")
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1
), numbered AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM raw_log) + row_number() OVER (ORDER BY topic, "partition", "offset") AS id,
           coalesce(decode(value), '') AS text
    FROM n
), o AS (
    SELECT *, coalesce(CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' END, false) AS is_obj FROM numbered
)
SELECT * FROM raw_log
UNION ALL
SELECT id,
       CASE WHEN is_obj AND json_type(text, '$.object_id') = 'VARCHAR' THEN json_extract_string(text, '$.object_id') END,
       CASE WHEN is_obj AND json_type(text, '$.object_type') = 'VARCHAR' THEN json_extract_string(text, '$.object_type') END,
       text, topic, "partition", "offset", "timestamp"
FROM o
