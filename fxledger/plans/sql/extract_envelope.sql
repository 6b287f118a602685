-- Stream records as raw-log rows, read with DuckDB's JSON functions.
WITH r AS (
    SELECT coalesce(decode(value), '') AS msg_value, topic, "partition", "offset", "timestamp" FROM bus_records
), o AS (
    SELECT *, coalesce(CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' END, false) AS is_obj FROM r
)
SELECT CASE WHEN is_obj AND json_type(msg_value, '$.object_id') = 'VARCHAR' THEN json_extract_string(msg_value, '$.object_id') END AS object_id,
       CASE WHEN is_obj AND json_type(msg_value, '$.object_type') = 'VARCHAR' THEN json_extract_string(msg_value, '$.object_type') END AS object_type,
       msg_value, topic, "partition", "offset", "timestamp" AS msg_dttm
FROM o
