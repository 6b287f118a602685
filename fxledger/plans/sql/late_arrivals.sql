-- Rows that arrived after their business day.
WITH v AS (SELECT DISTINCT * FROM pay_txn),
l AS (SELECT * FROM v WHERE transaction_dt IS NOT NULL AND CAST(msg_dttm AS DATE) > CAST(transaction_dt AS DATE))
SELECT CAST(transaction_dt AS DATE) AS business_day, CAST(msg_dttm AS DATE) AS arrival_day,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT operation_id) AS BIGINT) AS operations,
       CAST(count(*) FILTER (WHERE status = 'done') AS BIGINT) AS done_rows,
       CAST(transaction_dt AS DATE) IN (SELECT date_update FROM mart_published) AS published
FROM l GROUP BY ALL
