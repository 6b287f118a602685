-- Round halves away from zero with integer arithmetic: DuckDB divides decimals in floating point.
-- Seven-day least-squares linear forecast of daily turnover per currency.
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
known AS (SELECT currency_from, CAST(date_update - DATE '2022-10-01' AS DOUBLE) AS x, CAST(amount_total AS DOUBLE) AS y, date_update
          FROM metrics WHERE amount_total IS NOT NULL),
fits AS (SELECT currency_from, regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM known GROUP BY currency_from HAVING count(DISTINCT x) >= 2),
last AS (SELECT max(date_update) AS l FROM known)
SELECT f.currency_from, CAST(l + CAST(k AS INTEGER) AS DATE) AS date_update, f.a + f.b * CAST((l + CAST(k AS INTEGER)) - DATE '2022-10-01' AS DOUBLE) AS forecast
FROM fits f, last, range(1, 8) t(k)
