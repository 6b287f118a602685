-- Published turnover per day and its change from the previous published day.
WITH d AS (
    SELECT date_update, CAST(sum(amount_total) AS DECIMAL(24, 2)) AS amount_total,
           CAST(sum(cnt_transactions) AS BIGINT) AS cnt_transactions
    FROM mart_published GROUP BY date_update
)
SELECT date_update, amount_total, cnt_transactions,
       lag(date_update) OVER (ORDER BY date_update) AS prev_date,
       CAST(amount_total - lag(amount_total) OVER (ORDER BY date_update) AS DECIMAL(25, 2)) AS change
FROM d
