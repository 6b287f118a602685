-- Round halves away from zero with integer arithmetic: DuckDB divides decimals in floating point.
-- Mart rows inserted by staging every arrival day of both types, then publishing.
WITH cursors AS (
    SELECT workflow_key,
           coalesce(TRY_CAST(json_extract_string(workflow_settings, '$.last_loaded_id') AS BIGINT), -1) AS last_loaded_id
    FROM load_cursors
),
t_slice AS (
    SELECT r.* FROM raw_log r
    LEFT JOIN cursors c ON c.workflow_key = 'transaction_raw_to_stg_loader:' || strftime(CAST(r.msg_dttm AS DATE), '%Y-%m-%d')
    WHERE r.object_type = 'TRANSACTION' AND r.id > coalesce(c.last_loaded_id, -1)
),
r_slice AS (
    SELECT r.* FROM raw_log r
    LEFT JOIN cursors c ON c.workflow_key = 'currency_raw_to_stg_loader:' || strftime(CAST(r.msg_dttm AS DATE), '%Y-%m-%d')
    WHERE r.object_type = 'CURRENCY' AND r.id > coalesce(c.last_loaded_id, -1)
),
t_m AS (
    SELECT id, object_type, msg_value, msg_dttm,
           coalesce(CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' END, false) AS is_obj
    FROM t_slice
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
r_m AS (
    SELECT id, object_type, msg_value, msg_dttm,
           coalesce(CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' END, false) AS is_obj
    FROM r_slice
    WHERE object_type = 'CURRENCY'
),
r_f AS (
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
    FROM r_m
),
r_p AS (
    SELECT id, object_type, msg_value, msg_dttm, is_obj,
           CASE WHEN k_object_id = 'VARCHAR' THEN t_object_id END AS object_id,
           CASE WHEN k_sent_dttm = 'VARCHAR' AND regexp_full_match(t_sent_dttm, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?') THEN TRY_CAST(t_sent_dttm AS TIMESTAMP) END AS sent_dttm,
           CASE WHEN k_date_update = 'VARCHAR' AND regexp_full_match(t_date_update, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?') THEN TRY_CAST(t_date_update AS TIMESTAMP) END AS date_update,
           CASE WHEN TRY_CAST(CASE WHEN k_currency_code <> 'NULL' THEN t_currency_code END AS DECIMAL(38, 10)) = floor(TRY_CAST(CASE WHEN k_currency_code <> 'NULL' THEN t_currency_code END AS DECIMAL(38, 10))) AND TRY_CAST(CASE WHEN k_currency_code <> 'NULL' THEN t_currency_code END AS DECIMAL(38, 10)) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(TRY_CAST(CASE WHEN k_currency_code <> 'NULL' THEN t_currency_code END AS DECIMAL(38, 10)) AS BIGINT) END AS currency_code,
           CASE WHEN TRY_CAST(CASE WHEN k_currency_code_with <> 'NULL' THEN t_currency_code_with END AS DECIMAL(38, 10)) = floor(TRY_CAST(CASE WHEN k_currency_code_with <> 'NULL' THEN t_currency_code_with END AS DECIMAL(38, 10))) AND TRY_CAST(CASE WHEN k_currency_code_with <> 'NULL' THEN t_currency_code_with END AS DECIMAL(38, 10)) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(TRY_CAST(CASE WHEN k_currency_code_with <> 'NULL' THEN t_currency_code_with END AS DECIMAL(38, 10)) AS BIGINT) END AS currency_code_with,
           CASE WHEN abs(TRY_CAST(CASE WHEN k_currency_with_div <> 'NULL' THEN t_currency_with_div END AS DECIMAL(38, 24))) < 10 THEN CAST(round(TRY_CAST(CASE WHEN k_currency_with_div <> 'NULL' THEN t_currency_with_div END AS DECIMAL(38, 24)), 13) AS DECIMAL(14, 13)) END AS currency_with_div
    FROM r_f
),
r_checked AS (
    SELECT *, coalesce(is_obj
       AND object_id IS NOT NULL
       AND sent_dttm IS NOT NULL
       AND date_update IS NOT NULL
       AND currency_code IS NOT NULL
       AND currency_code_with IS NOT NULL
       AND currency_with_div IS NOT NULL, false) AS ok FROM r_p
),
txn_all AS (
    SELECT * FROM pay_txn
    UNION ALL SELECT id, object_id, msg_dttm, sent_dttm, operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount, transaction_dt FROM t_checked WHERE ok AND id NOT IN (SELECT id FROM pay_txn)
),
rate_all AS (
    SELECT * FROM pay_rate
    UNION ALL SELECT id, object_id, msg_dttm, sent_dttm, date_update, currency_code, currency_code_with, currency_with_div FROM r_checked WHERE ok AND id NOT IN (SELECT id FROM pay_rate)
),
eligible AS (
    SELECT *, CAST(transaction_dt AS DATE) AS day
    FROM txn_all
    WHERE status = 'done' AND account_number_from <> -1 AND transaction_dt IS NOT NULL
),
latest AS (
    SELECT * FROM eligible
    QUALIFY id = max(id) OVER (PARTITION BY day, operation_id)
),
rates AS (
    SELECT DISTINCT currency_code, currency_with_div, CAST(date_update AS DATE) AS rate_date
    FROM rate_all
    WHERE currency_code_with = 420
),
converted AS (
    SELECT l.*, r.currency_with_div AS rate,
           CASE WHEN l.currency_code = 420 THEN CAST(1 AS DECIMAL(14, 13)) ELSE r.currency_with_div END AS multiplier,
           CAST(l.amount AS DECIMAL(20, 2))
             * CASE WHEN l.currency_code = 420 THEN CAST(1 AS DECIMAL(14, 13)) ELSE r.currency_with_div END AS base_amount
    FROM latest l
    LEFT JOIN rates r ON l.currency_code = r.currency_code AND l.day = r.rate_date
),
metrics AS (
    SELECT day AS date_update, currency_code AS currency_from,
           CAST(round(sum(base_amount), 2) AS DECIMAL(14, 2)) AS amount_total,
           CAST(count(*) AS BIGINT) AS cnt_transactions,
           CAST(sign(sum(base_amount)) * ((CAST(floor(abs(sum(base_amount)) * 200) AS HUGEINT) + count(*)) // (2 * count(*))) * 0.01
                AS DECIMAL(14, 2)) AS avg_transactions_per_account,
           CAST(count(DISTINCT account_number_from) AS BIGINT) AS cnt_accounts_make_transactions
    FROM converted
    GROUP BY day, currency_code
),
coverage AS (
    SELECT k.day AS date_update, k.currency_code AS currency_from
    FROM (SELECT DISTINCT day, currency_code FROM latest WHERE currency_code <> 420) k
    LEFT JOIN (SELECT currency_code, rate_date, count(*) AS n FROM rates GROUP BY ALL) c
      ON k.currency_code = c.currency_code AND k.day = c.rate_date
    WHERE coalesce(c.n, 0) <> 1
),
candidates AS (
    SELECT * FROM metrics m
    WHERE NOT EXISTS (SELECT 1 FROM mart_published p WHERE p.date_update = m.date_update AND p.currency_from = m.currency_from)
),
refused AS (
    SELECT DISTINCT c.date_update FROM candidates c
    JOIN coverage v ON v.date_update = c.date_update AND v.currency_from = c.currency_from
),
inserted AS (SELECT * FROM candidates WHERE date_update NOT IN (SELECT date_update FROM refused))
SELECT * FROM inserted
