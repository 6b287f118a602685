-- One summary per operation over distinct staged rows.
WITH v AS (SELECT DISTINCT * FROM pay_txn)
SELECT operation_id, CAST(count(*) AS BIGINT) AS versions,
       arg_min(status, id) AS first_status, arg_max(status, id) AS last_status,
       min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt,
       CAST(count(*) FILTER (WHERE status = 'done') AS BIGINT) AS done_versions,
       CAST(count(DISTINCT currency_code) AS BIGINT) AS currencies
FROM v GROUP BY operation_id
