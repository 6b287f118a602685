-- Each operation's highest-id version over staged and newly parsed versions.
WITH t_m AS (
    SELECT id, object_type, msg_value, msg_dttm,
           coalesce(CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' END, false) AS is_obj
    FROM raw_log
    WHERE object_type = 'TRANSACTION'
),
t_f AS (
    SELECT id, object_type, msg_value, msg_dttm, is_obj,
           CASE WHEN is_obj THEN json_type(msg_value, '$.object_id') END AS k_object_id,
           CASE WHEN is_obj THEN json_extract_string(msg_value, '$.object_id') END AS t_object_id,
           CASE WHEN is_obj THEN json_type(msg_value, '$.sent_dttm') END AS k_sent_dttm,
           CASE WHEN is_obj THEN json_extract_string(msg_value, '$.sent_dttm') END AS t_sent_dttm,
           CASE WHEN is_obj THEN json_type(msg_value, '$.payload.operation_id') END AS k_operation_id,
           CASE WHEN is_obj THEN json_extract_string(msg_value, '$.payload.operation_id') END AS t_operation_id,
           CASE WHEN is_obj THEN json_type(msg_value, '$.payload.account_number_from') END AS k_account_number_from,
           CASE WHEN is_obj THEN json_extract_string(msg_value, '$.payload.account_number_from') END AS t_account_number_from,
           CASE WHEN is_obj THEN json_type(msg_value, '$.payload.account_number_to') END AS k_account_number_to,
           CASE WHEN is_obj THEN json_extract_string(msg_value, '$.payload.account_number_to') END AS t_account_number_to,
           CASE WHEN is_obj THEN json_type(msg_value, '$.payload.currency_code') END AS k_currency_code,
           CASE WHEN is_obj THEN json_extract_string(msg_value, '$.payload.currency_code') END AS t_currency_code,
           CASE WHEN is_obj THEN json_type(msg_value, '$.payload.country') END AS k_country,
           CASE WHEN is_obj THEN json_extract_string(msg_value, '$.payload.country') END AS t_country,
           CASE WHEN is_obj THEN json_type(msg_value, '$.payload.status') END AS k_status,
           CASE WHEN is_obj THEN json_extract_string(msg_value, '$.payload.status') END AS t_status,
           CASE WHEN is_obj THEN json_type(msg_value, '$.payload.transaction_type') END AS k_transaction_type,
           CASE WHEN is_obj THEN json_extract_string(msg_value, '$.payload.transaction_type') END AS t_transaction_type,
           CASE WHEN is_obj THEN json_type(msg_value, '$.payload.amount') END AS k_amount,
           CASE WHEN is_obj THEN json_extract_string(msg_value, '$.payload.amount') END AS t_amount,
           CASE WHEN is_obj THEN json_type(msg_value, '$.payload.transaction_dt') END AS k_transaction_dt,
           CASE WHEN is_obj THEN json_extract_string(msg_value, '$.payload.transaction_dt') END AS t_transaction_dt
    FROM t_m
),
t_p AS (
    SELECT id, object_type, msg_value, msg_dttm, is_obj,
           CASE WHEN k_object_id = 'VARCHAR' THEN t_object_id END AS object_id,
           CASE WHEN k_sent_dttm = 'VARCHAR' AND regexp_full_match(t_sent_dttm, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN TRY_CAST(t_sent_dttm AS TIMESTAMP) END AS sent_dttm,
           CASE WHEN k_operation_id = 'VARCHAR' THEN t_operation_id END AS operation_id,
           CASE WHEN TRY_CAST(CASE WHEN k_account_number_from <> 'NULL' THEN t_account_number_from END AS DECIMAL(38, 10)) = floor(TRY_CAST(CASE WHEN k_account_number_from <> 'NULL' THEN t_account_number_from END AS DECIMAL(38, 10))) AND TRY_CAST(CASE WHEN k_account_number_from <> 'NULL' THEN t_account_number_from END AS DECIMAL(38, 10)) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(TRY_CAST(CASE WHEN k_account_number_from <> 'NULL' THEN t_account_number_from END AS DECIMAL(38, 10)) AS BIGINT) END AS account_number_from,
           CASE WHEN TRY_CAST(CASE WHEN k_account_number_to <> 'NULL' THEN t_account_number_to END AS DECIMAL(38, 10)) = floor(TRY_CAST(CASE WHEN k_account_number_to <> 'NULL' THEN t_account_number_to END AS DECIMAL(38, 10))) AND TRY_CAST(CASE WHEN k_account_number_to <> 'NULL' THEN t_account_number_to END AS DECIMAL(38, 10)) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(TRY_CAST(CASE WHEN k_account_number_to <> 'NULL' THEN t_account_number_to END AS DECIMAL(38, 10)) AS BIGINT) END AS account_number_to,
           CASE WHEN TRY_CAST(CASE WHEN k_currency_code <> 'NULL' THEN t_currency_code END AS DECIMAL(38, 10)) = floor(TRY_CAST(CASE WHEN k_currency_code <> 'NULL' THEN t_currency_code END AS DECIMAL(38, 10))) AND TRY_CAST(CASE WHEN k_currency_code <> 'NULL' THEN t_currency_code END AS DECIMAL(38, 10)) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(TRY_CAST(CASE WHEN k_currency_code <> 'NULL' THEN t_currency_code END AS DECIMAL(38, 10)) AS BIGINT) END AS currency_code,
           CASE WHEN k_country = 'VARCHAR' THEN t_country END AS country,
           CASE WHEN k_status = 'VARCHAR' THEN t_status END AS status,
           CASE WHEN k_transaction_type = 'VARCHAR' THEN t_transaction_type END AS transaction_type,
           CASE WHEN TRY_CAST(CASE WHEN k_amount <> 'NULL' THEN t_amount END AS DECIMAL(38, 18)) = round(TRY_CAST(CASE WHEN k_amount <> 'NULL' THEN t_amount END AS DECIMAL(38, 18)), 2) AND abs(TRY_CAST(CASE WHEN k_amount <> 'NULL' THEN t_amount END AS DECIMAL(38, 18))) < 1000000000000 THEN CAST(TRY_CAST(CASE WHEN k_amount <> 'NULL' THEN t_amount END AS DECIMAL(38, 18)) AS DECIMAL(14, 2)) END AS amount,
           CASE WHEN k_transaction_dt = 'VARCHAR' AND regexp_full_match(t_transaction_dt, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?') THEN TRY_CAST(t_transaction_dt AS TIMESTAMP) END AS transaction_dt
    FROM t_f
),
t_checked AS (
    SELECT *, coalesce(is_obj
       AND object_id IS NOT NULL
       AND sent_dttm IS NOT NULL
       AND operation_id IS NOT NULL
       AND account_number_from IS NOT NULL
       AND account_number_to IS NOT NULL
       AND currency_code IS NOT NULL
       AND country IS NOT NULL
       AND status IS NOT NULL
       AND transaction_type IS NOT NULL
       AND amount IS NOT NULL
       AND transaction_dt IS NOT NULL, false) AS ok FROM t_p
),
versions AS (
    SELECT operation_id, id, status, account_number_from, currency_code, amount, transaction_dt FROM pay_txn
    UNION ALL
    SELECT operation_id, id, status, account_number_from, currency_code, amount, transaction_dt FROM t_checked WHERE ok
)
SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY operation_id ORDER BY id DESC) = 1
