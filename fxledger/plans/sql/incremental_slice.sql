-- Transaction messages after their arrival day's cursor.
WITH cursors AS (
    SELECT workflow_key,
           coalesce(TRY_CAST(json_extract_string(workflow_settings, '$.last_loaded_id') AS BIGINT), -1) AS last_loaded_id
    FROM load_cursors
)
SELECT r.id, r.msg_value, r.msg_dttm
FROM raw_log r
LEFT JOIN cursors c ON c.workflow_key = 'transaction_raw_to_stg_loader:' || strftime(CAST(r.msg_dttm AS DATE), '%Y-%m-%d')
WHERE r.object_type = 'TRANSACTION' AND r.id > coalesce(c.last_loaded_id, -1)
