-- Senders starting 20 or more operations within ten minutes of a start time.
WITH v AS (SELECT DISTINCT * FROM pay_txn),
ops AS (
    SELECT operation_id,
           arg_min(account_number_from, id) FILTER (WHERE transaction_dt IS NOT NULL) AS account,
           arg_min(transaction_dt, id) FILTER (WHERE transaction_dt IS NOT NULL) AS start
    FROM v GROUP BY operation_id
),
kept AS (SELECT * FROM ops WHERE start IS NOT NULL AND account <> -1),
starts AS (SELECT DISTINCT account, start FROM kept)
SELECT s.account, s.start AS window_start, CAST(count(*) AS BIGINT) AS ops
FROM starts s JOIN kept k
  ON k.account = s.account AND k.start >= s.start AND k.start < s.start + INTERVAL 10 MINUTE
GROUP BY s.account, s.start
HAVING count(*) >= 20
