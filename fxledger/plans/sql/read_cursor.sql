-- Last loaded id per workflow key, -1 when unreadable.
WITH cursors AS (
    SELECT workflow_key,
           coalesce(TRY_CAST(json_extract_string(workflow_settings, '$.last_loaded_id') AS BIGINT), -1) AS last_loaded_id
    FROM load_cursors
)
SELECT * FROM cursors
