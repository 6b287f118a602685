-- Round halves away from zero with integer arithmetic: DuckDB divides decimals in floating point.
-- Days more than three sample standard deviations from the prior 14 days.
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
metrics AS (
    SELECT day AS date_update, currency_code AS currency_from,
           CAST(round(sum(base_amount), 2) AS DECIMAL(14, 2)) AS amount_total,
           CAST(count(*) AS BIGINT) AS cnt_transactions,
           CAST(sign(sum(base_amount)) * ((CAST(floor(abs(sum(base_amount)) * 200) AS HUGEINT) + count(*)) // (2 * count(*))) * 0.01
                AS DECIMAL(14, 2)) AS avg_transactions_per_account,
           CAST(count(DISTINCT account_number_from) AS BIGINT) AS cnt_accounts_make_transactions
    FROM converted
    GROUP BY day, currency_code
),
scored AS (
    SELECT date_update, currency_from, amount_total,
           count(amount_total) OVER w AS n,
           avg(CAST(amount_total AS DOUBLE)) OVER w AS mean,
           stddev_samp(CAST(amount_total AS DOUBLE)) OVER w AS stddev
    FROM metrics
    WHERE amount_total IS NOT NULL
    WINDOW w AS (PARTITION BY currency_from ORDER BY date_update
                 RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)
)
SELECT date_update, currency_from, amount_total, mean, stddev,
       (CAST(amount_total AS DOUBLE) - mean) / stddev AS z
FROM scored
WHERE n >= 7 AND stddev > 0 AND abs((CAST(amount_total AS DOUBLE) - mean) / stddev) > 3
