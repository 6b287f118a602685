-- Consecutive status pairs in ingest order.
WITH v AS (SELECT DISTINCT * FROM pay_txn),
p AS (SELECT lag(status) OVER w AS from_status, status AS to_status, lag(id) OVER w AS prev_id
      FROM v WINDOW w AS (PARTITION BY operation_id ORDER BY id))
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions
FROM p WHERE prev_id IS NOT NULL GROUP BY ALL
