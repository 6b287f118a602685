-- Active senders per day, first-time and returning.
WITH eligible AS (
    SELECT *, CAST(transaction_dt AS DATE) AS day
    FROM pay_txn
    WHERE status = 'done' AND account_number_from <> -1 AND transaction_dt IS NOT NULL
),
p AS (SELECT DISTINCT account_number_from AS account, day FROM eligible),
f AS (SELECT *, min(day) OVER (PARTITION BY account) AS first_day FROM p)
SELECT day, CAST(count(*) AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE day = first_day) AS BIGINT) AS new,
       CAST(count(*) - count(*) FILTER (WHERE day = first_day) AS BIGINT) AS returning
FROM f GROUP BY day
