-- The mart's choice of versions made again for every arrival date.
WITH eligible AS (
    SELECT *, CAST(transaction_dt AS DATE) AS day, CAST(msg_dttm AS DATE) AS arrived
    FROM pay_txn
    WHERE status = 'done' AND account_number_from <> -1 AND transaction_dt IS NOT NULL
),
rates AS (
    SELECT DISTINCT currency_code, currency_with_div, CAST(date_update AS DATE) AS rate_date
    FROM pay_rate
    WHERE currency_code_with = 420
),
dates AS (SELECT DISTINCT day, arrived AS arrival_date FROM eligible),
known AS (
    SELECT d.arrival_date, e.*
    FROM dates d JOIN eligible e ON e.day = d.day AND e.arrived <= d.arrival_date
    QUALIFY e.id = max(e.id) OVER (PARTITION BY d.arrival_date, e.day, e.operation_id)
),
valued AS (
    SELECT k.day, k.arrival_date,
           CAST(k.amount AS DECIMAL(20, 2))
             * CASE WHEN k.currency_code = 420 THEN CAST(1 AS DECIMAL(14, 13)) ELSE r.currency_with_div END AS v
    FROM known k LEFT JOIN rates r ON k.currency_code = r.currency_code AND k.day = r.rate_date
),
totals AS (
    SELECT day AS business_day, arrival_date, CAST(round(coalesce(sum(v), 0), 2) AS DECIMAL(18, 2)) AS amount_total,
           CAST(count(v) AS BIGINT) AS cnt_transactions
    FROM valued GROUP BY ALL
)
SELECT *, CAST(amount_total AS DOUBLE) / nullif(CAST(last_value(amount_total) OVER (
           PARTITION BY business_day ORDER BY arrival_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS DOUBLE), 0) AS share
FROM totals
