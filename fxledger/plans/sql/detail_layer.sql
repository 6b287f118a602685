WITH started AS (
    SELECT *, max(msg_dttm) OVER (PARTITION BY operation_id ORDER BY id) AS valid_from
    FROM (SELECT DISTINCT ON (id) * FROM pay_txn)
)
SELECT
    operation_id,
    row_number() OVER (PARTITION BY operation_id ORDER BY id) AS version,
    id,
    valid_from,
    lead(valid_from) OVER (PARTITION BY operation_id ORDER BY id) AS valid_to,
    status, account_number_from, account_number_to, currency_code, country, transaction_type, amount, transaction_dt
FROM started
