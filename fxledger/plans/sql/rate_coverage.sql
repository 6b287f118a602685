-- Mart keys other than the base currency with no rate or several rates.
WITH eligible AS (
    SELECT *, CAST(transaction_dt AS DATE) AS day
    FROM pay_txn
    WHERE status = 'done' AND account_number_from <> -1 AND transaction_dt IS NOT NULL
),
latest AS (
    SELECT * FROM eligible
    QUALIFY id = max(id) OVER (PARTITION BY day, operation_id)
),
rates AS (
    SELECT DISTINCT currency_code, currency_with_div, CAST(date_update AS DATE) AS rate_date
    FROM pay_rate
    WHERE currency_code_with = 420
),
keys AS (SELECT DISTINCT day, currency_code FROM latest WHERE currency_code <> 420),
counts AS (SELECT currency_code, rate_date, count(*) AS n FROM rates GROUP BY ALL)
SELECT k.day AS date_update, k.currency_code AS currency_from, CAST(coalesce(c.n, 0) AS BIGINT) AS rates,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'missing' ELSE 'conflict' END AS problem
FROM keys k LEFT JOIN counts c ON k.currency_code = c.currency_code AND k.day = c.rate_date
WHERE coalesce(c.n, 0) <> 1
