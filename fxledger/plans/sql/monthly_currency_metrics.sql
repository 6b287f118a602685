-- Round halves away from zero with integer arithmetic: DuckDB divides decimals in floating point.
-- Mart measures per month and currency; senders distinct over the month.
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
converted AS (
    SELECT l.*, r.currency_with_div AS rate,
           CASE WHEN l.currency_code = 420 THEN CAST(1 AS DECIMAL(14, 13)) ELSE r.currency_with_div END AS multiplier,
           CAST(l.amount AS DECIMAL(20, 2))
             * CASE WHEN l.currency_code = 420 THEN CAST(1 AS DECIMAL(14, 13)) ELSE r.currency_with_div END AS base_amount
    FROM latest l
    LEFT JOIN rates r ON l.currency_code = r.currency_code AND l.day = r.rate_date
),
g AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month, currency_code AS currency_from,
           sum(base_amount) AS s, count(*) AS n, count(DISTINCT account_number_from) AS a
    FROM converted GROUP BY ALL
)
SELECT month, currency_from, CAST(round(s, 2) AS DECIMAL(18, 2)) AS amount_total, CAST(n AS BIGINT) AS cnt_transactions,
       CAST(sign(s) * ((CAST(floor(abs(s) * 200) AS HUGEINT) + n) // (2 * n)) * 0.01 AS DECIMAL(18, 2))
           AS avg_transactions_per_account,
       CAST(a AS BIGINT) AS cnt_accounts_make_transactions
FROM g
