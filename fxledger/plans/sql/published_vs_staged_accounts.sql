WITH eligible AS (
    SELECT *, CAST(transaction_dt AS DATE) AS day
    FROM pay_txn
    WHERE status = 'done' AND account_number_from <> -1 AND transaction_dt IS NOT NULL
),
latest AS (
    SELECT * FROM eligible
    QUALIFY rank() OVER (PARTITION BY day, operation_id ORDER BY id DESC) = 1
),
staged AS (
    SELECT day, currency_code, count(DISTINCT account_number_from) AS accounts
    FROM latest
    GROUP BY day, currency_code
)
SELECT
    m.date_update,
    m.currency_from,
    m.cnt_accounts_make_transactions AS stored_accounts,
    coalesce(s.accounts, 0) AS staged_accounts,
    coalesce(s.accounts, 0) - m.cnt_accounts_make_transactions AS difference
FROM mart_published AS m
LEFT JOIN staged AS s ON s.day = m.date_update AND s.currency_code = m.currency_from
