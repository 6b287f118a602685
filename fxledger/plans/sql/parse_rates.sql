-- Typed messages per the staging rules, read with DuckDB's JSON functions.
WITH m AS (
    SELECT id, object_type, msg_value, msg_dttm,
           coalesce(CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' END, false) AS is_obj
    FROM raw_log
    WHERE object_type = 'CURRENCY'
),
f AS (
    SELECT id, object_type, msg_value, msg_dttm, is_obj,
           CASE WHEN is_obj THEN json_type(msg_value, '$.object_id') END AS k_object_id,
           CASE WHEN is_obj THEN json_extract_string(msg_value, '$.object_id') END AS t_object_id,
           CASE WHEN is_obj THEN json_type(msg_value, '$.sent_dttm') END AS k_sent_dttm,
           CASE WHEN is_obj THEN json_extract_string(msg_value, '$.sent_dttm') END AS t_sent_dttm,
           CASE WHEN is_obj THEN json_type(msg_value, '$.payload.date_update') END AS k_date_update,
           CASE WHEN is_obj THEN json_extract_string(msg_value, '$.payload.date_update') END AS t_date_update,
           CASE WHEN is_obj THEN json_type(msg_value, '$.payload.currency_code') END AS k_currency_code,
           CASE WHEN is_obj THEN json_extract_string(msg_value, '$.payload.currency_code') END AS t_currency_code,
           CASE WHEN is_obj THEN json_type(msg_value, '$.payload.currency_code_with') END AS k_currency_code_with,
           CASE WHEN is_obj THEN json_extract_string(msg_value, '$.payload.currency_code_with') END AS t_currency_code_with,
           CASE WHEN is_obj THEN json_type(msg_value, '$.payload.currency_with_div') END AS k_currency_with_div,
           CASE WHEN is_obj THEN json_extract_string(msg_value, '$.payload.currency_with_div') END AS t_currency_with_div
    FROM m
),
p AS (
    SELECT id, object_type, msg_value, msg_dttm, is_obj,
           CASE WHEN k_object_id = 'VARCHAR' THEN t_object_id END AS object_id,
           CASE WHEN k_sent_dttm = 'VARCHAR' AND regexp_full_match(t_sent_dttm, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?') THEN TRY_CAST(t_sent_dttm AS TIMESTAMP) END AS sent_dttm,
           CASE WHEN k_date_update = 'VARCHAR' AND regexp_full_match(t_date_update, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?') THEN TRY_CAST(t_date_update AS TIMESTAMP) END AS date_update,
           CASE WHEN TRY_CAST(CASE WHEN k_currency_code <> 'NULL' THEN t_currency_code END AS DECIMAL(38, 10)) = floor(TRY_CAST(CASE WHEN k_currency_code <> 'NULL' THEN t_currency_code END AS DECIMAL(38, 10))) AND TRY_CAST(CASE WHEN k_currency_code <> 'NULL' THEN t_currency_code END AS DECIMAL(38, 10)) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(TRY_CAST(CASE WHEN k_currency_code <> 'NULL' THEN t_currency_code END AS DECIMAL(38, 10)) AS BIGINT) END AS currency_code,
           CASE WHEN TRY_CAST(CASE WHEN k_currency_code_with <> 'NULL' THEN t_currency_code_with END AS DECIMAL(38, 10)) = floor(TRY_CAST(CASE WHEN k_currency_code_with <> 'NULL' THEN t_currency_code_with END AS DECIMAL(38, 10))) AND TRY_CAST(CASE WHEN k_currency_code_with <> 'NULL' THEN t_currency_code_with END AS DECIMAL(38, 10)) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(TRY_CAST(CASE WHEN k_currency_code_with <> 'NULL' THEN t_currency_code_with END AS DECIMAL(38, 10)) AS BIGINT) END AS currency_code_with,
           CASE WHEN abs(TRY_CAST(CASE WHEN k_currency_with_div <> 'NULL' THEN t_currency_with_div END AS DECIMAL(38, 24))) < 10 THEN CAST(round(TRY_CAST(CASE WHEN k_currency_with_div <> 'NULL' THEN t_currency_with_div END AS DECIMAL(38, 24)), 13) AS DECIMAL(14, 13)) END AS currency_with_div
    FROM f
),
checked AS (
    SELECT *, coalesce(is_obj
       AND object_id IS NOT NULL
       AND sent_dttm IS NOT NULL
       AND date_update IS NOT NULL
       AND currency_code IS NOT NULL
       AND currency_code_with IS NOT NULL
       AND currency_with_div IS NOT NULL, false) AS ok FROM p
)
SELECT id, object_id, msg_dttm, sent_dttm, date_update, currency_code, currency_code_with, currency_with_div FROM checked WHERE ok
