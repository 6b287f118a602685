-- Money in, out and net per account and day.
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
sides AS (
    SELECT day, account_number_from AS account, CAST(0 AS DECIMAL(38, 15)) AS i, base_amount AS o FROM converted WHERE base_amount IS NOT NULL
    UNION ALL
    SELECT day, account_number_to AS account, base_amount AS i, CAST(0 AS DECIMAL(38, 15)) AS o FROM converted WHERE base_amount IS NOT NULL
),
g AS (SELECT day, account, sum(i) AS i, sum(o) AS o FROM sides GROUP BY ALL)
SELECT day, account, CAST(round(i, 2) AS DECIMAL(18, 2)) AS inflow, CAST(round(o, 2) AS DECIMAL(18, 2)) AS outflow, CAST(round(i - o, 2) AS DECIMAL(18, 2)) AS net
FROM g
