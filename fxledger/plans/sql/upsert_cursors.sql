-- Cursor table after staging every arrival day of both message types.
WITH cursors AS (
    SELECT workflow_key, workflow_settings,
           coalesce(TRY_CAST(json_extract_string(workflow_settings, '$.last_loaded_id') AS BIGINT), -1) AS last_loaded_id
    FROM load_cursors
), workflows AS (
    SELECT * FROM (VALUES ('transaction_raw_to_stg_loader', 'TRANSACTION'), ('currency_raw_to_stg_loader', 'CURRENCY')) t(workflow, object_type)
), highest AS (
    SELECT w.workflow || ':' || strftime(CAST(r.msg_dttm AS DATE), '%Y-%m-%d') AS workflow_key, max(r.id) AS max_id
    FROM raw_log r JOIN workflows w ON r.object_type = w.object_type
    GROUP BY 1
), advanced AS (
    SELECT h.workflow_key, h.max_id FROM highest h LEFT JOIN cursors c ON c.workflow_key = h.workflow_key
    WHERE h.max_id > coalesce(c.last_loaded_id, -1)
)
SELECT workflow_key, workflow_settings, last_loaded_id FROM cursors
WHERE workflow_key NOT IN (SELECT workflow_key FROM advanced)
UNION ALL
SELECT workflow_key, '{"last_loaded_id": ' || CAST(max_id AS VARCHAR) || '}', max_id FROM advanced
