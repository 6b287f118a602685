-- Weekly sender cohorts and their activity in later weeks.
WITH eligible AS (
    SELECT *, CAST(transaction_dt AS DATE) AS day
    FROM pay_txn
    WHERE status = 'done' AND account_number_from <> -1 AND transaction_dt IS NOT NULL
),
w AS (SELECT DISTINCT account_number_from AS account, CAST(date_trunc('week', day) AS DATE) AS week FROM eligible),
c AS (SELECT *, min(week) OVER (PARTITION BY account) AS cohort_week FROM w),
g AS (SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_offset, count(*) AS senders FROM c GROUP BY ALL)
SELECT cohort_week, week_offset, CAST(senders AS BIGINT) AS senders,
       CAST(max(CASE WHEN week_offset = 0 THEN senders END) OVER (PARTITION BY cohort_week) AS BIGINT) AS cohort_size
FROM g
