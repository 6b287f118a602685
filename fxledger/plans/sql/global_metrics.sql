-- The daily mart per (business day, source currency), for DuckDB.
-- The amount is widened before multiplying so the exact product fits, and the
-- average is rounded half away from zero with integer arithmetic because
-- DuckDB divides decimals in floating point.
WITH eligible AS (
    SELECT *, CAST(transaction_dt AS DATE) AS day
    FROM pay_txn
    WHERE status = 'done' AND account_number_from <> -1 AND transaction_dt IS NOT NULL
), latest AS (
    SELECT * FROM eligible
    QUALIFY id = max(id) OVER (PARTITION BY day, operation_id)
), rates AS (
    SELECT DISTINCT currency_code, currency_with_div, CAST(date_update AS DATE) AS rate_date
    FROM pay_rate
    WHERE currency_code_with = 420
), converted AS (
    SELECT l.day, l.currency_code, l.account_number_from,
           CAST(l.amount AS DECIMAL(20, 2))
             * CASE WHEN l.currency_code = 420 THEN CAST(1 AS DECIMAL(14, 13)) ELSE r.currency_with_div END AS v
    FROM latest l
    LEFT JOIN rates r ON l.currency_code = r.currency_code AND l.day = r.rate_date
), grouped AS (
    SELECT day, currency_code, sum(v) AS s, count(*) AS n,
           count(DISTINCT account_number_from) AS accounts
    FROM converted
    GROUP BY day, currency_code
)
SELECT day AS date_update,
       currency_code AS currency_from,
       CAST(round(s, 2) AS DECIMAL(14, 2)) AS amount_total,
       CAST(n AS BIGINT) AS cnt_transactions,
       CAST(sign(s) * ((CAST(floor(abs(s) * 200) AS HUGEINT) + n) // (2 * n)) * 0.01 AS DECIMAL(14, 2))
           AS avg_transactions_per_account,
       CAST(accounts AS BIGINT) AS cnt_accounts_make_transactions
FROM grouped
