-- Duplicate ids and NULL required values in the staged tables.
SELECT 'pay_txn' AS table_name, 'duplicate_key' AS kind, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM pay_txn GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'pay_rate', 'duplicate_key', 'id', CAST(id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM pay_rate GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'pay_txn', 'null', column_name, NULL, CAST(rows AS BIGINT) FROM (
    UNPIVOT (SELECT count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE object_id IS NULL) AS object_id,
                    count(*) FILTER (WHERE msg_dttm IS NULL) AS msg_dttm, count(*) FILTER (WHERE sent_dttm IS NULL) AS sent_dttm,
                    count(*) FILTER (WHERE operation_id IS NULL) AS operation_id,
                    count(*) FILTER (WHERE account_number_from IS NULL) AS account_number_from,
                    count(*) FILTER (WHERE account_number_to IS NULL) AS account_number_to,
                    count(*) FILTER (WHERE currency_code IS NULL) AS currency_code, count(*) FILTER (WHERE country IS NULL) AS country,
                    count(*) FILTER (WHERE status IS NULL) AS status, count(*) FILTER (WHERE transaction_type IS NULL) AS transaction_type,
                    count(*) FILTER (WHERE amount IS NULL) AS amount FROM pay_txn)
    ON COLUMNS(*) INTO NAME column_name VALUE rows) WHERE rows > 0
UNION ALL
SELECT 'pay_rate', 'null', column_name, NULL, CAST(rows AS BIGINT) FROM (
    UNPIVOT (SELECT count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE object_id IS NULL) AS object_id,
                    count(*) FILTER (WHERE msg_dttm IS NULL) AS msg_dttm, count(*) FILTER (WHERE sent_dttm IS NULL) AS sent_dttm,
                    count(*) FILTER (WHERE date_update IS NULL) AS date_update, count(*) FILTER (WHERE currency_code IS NULL) AS currency_code,
                    count(*) FILTER (WHERE currency_code_with IS NULL) AS currency_code_with,
                    count(*) FILTER (WHERE currency_with_div IS NULL) AS currency_with_div FROM pay_rate)
    ON COLUMNS(*) INTO NAME column_name VALUE rows) WHERE rows > 0
