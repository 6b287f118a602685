-- Round halves away from zero with integer arithmetic: DuckDB divides decimals in floating point.
-- The mart after one publishing run.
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
coverage AS (
    SELECT k.day AS date_update, k.currency_code AS currency_from
    FROM (SELECT DISTINCT day, currency_code FROM latest WHERE currency_code <> 420) k
    LEFT JOIN (SELECT currency_code, rate_date, count(*) AS n FROM rates GROUP BY ALL) c
      ON k.currency_code = c.currency_code AND k.day = c.rate_date
    WHERE coalesce(c.n, 0) <> 1
),
candidates AS (
    SELECT * FROM metrics m
    WHERE NOT EXISTS (SELECT 1 FROM mart_published p WHERE p.date_update = m.date_update AND p.currency_from = m.currency_from)
),
refused AS (
    SELECT DISTINCT c.date_update FROM candidates c
    JOIN coverage v ON v.date_update = c.date_update AND v.currency_from = c.currency_from
),
inserted AS (SELECT * FROM candidates WHERE date_update NOT IN (SELECT date_update FROM refused))
SELECT * FROM mart_published UNION ALL SELECT * FROM inserted
