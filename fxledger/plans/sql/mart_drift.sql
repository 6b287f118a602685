-- Published mart against a recomputation over the published days.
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
span AS (SELECT min(date_update) AS lo, max(date_update) AS hi FROM mart_published),
cur AS (SELECT m.* FROM metrics m, span WHERE m.date_update BETWEEN span.lo AND span.hi),
j AS (
    SELECT coalesce(s.date_update, c.date_update) AS date_update, coalesce(s.currency_from, c.currency_from) AS currency_from,
           CASE WHEN c.currency_from IS NULL THEN 'only_stored'
                WHEN s.currency_from IS NULL THEN 'only_current'
                WHEN s.amount_total IS DISTINCT FROM c.amount_total
                  OR s.cnt_transactions IS DISTINCT FROM c.cnt_transactions
                  OR s.avg_transactions_per_account IS DISTINCT FROM c.avg_transactions_per_account
                  OR s.cnt_accounts_make_transactions IS DISTINCT FROM c.cnt_accounts_make_transactions THEN 'changed' END AS state,
           s.amount_total AS stored_amount_total, c.amount_total AS current_amount_total,
           s.cnt_transactions AS stored_cnt_transactions, c.cnt_transactions AS current_cnt_transactions
    FROM mart_published s FULL JOIN cur c ON s.date_update = c.date_update AND s.currency_from = c.currency_from
)
SELECT * FROM j WHERE state IS NOT NULL
