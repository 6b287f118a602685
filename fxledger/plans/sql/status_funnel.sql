-- Operations per start day and how many end done.
WITH v AS (SELECT DISTINCT * FROM pay_txn),
o AS (
    SELECT operation_id,
           arg_min(transaction_dt, id) FILTER (WHERE transaction_dt IS NOT NULL) AS start_dt,
           arg_max(status, id) AS final_status
    FROM v GROUP BY operation_id
)
SELECT CAST(start_dt AS DATE) AS start_day, CAST(count(*) AS BIGINT) AS operations,
       CAST(count(*) FILTER (WHERE final_status = 'done') AS BIGINT) AS done,
       CAST(count(*) FILTER (WHERE final_status = 'done') AS DOUBLE) / count(*) AS done_share
FROM o WHERE start_dt IS NOT NULL GROUP BY ALL
