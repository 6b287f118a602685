-- Each week's senders compared one by one with those of the week before.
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
sender AS (
    SELECT CAST(date_trunc('week', day) AS DATE) AS week, account_number_from AS acc, sum(base_amount) AS t
    FROM converted WHERE base_amount IS NOT NULL GROUP BY ALL
),
weeks AS (SELECT week, lag(week) OVER (ORDER BY week) AS prev FROM (SELECT DISTINCT week FROM sender)),
pairs AS (
    SELECT w.week, s.t, NULL AS t0,
           CASE WHEN EXISTS (SELECT 1 FROM sender e WHERE e.acc = s.acc AND e.week < w.week) THEN 'returned' ELSE 'new' END AS kind
    FROM weeks w JOIN sender s ON s.week = w.week
    WHERE NOT EXISTS (SELECT 1 FROM sender p WHERE p.acc = s.acc AND p.week = w.prev)
    UNION ALL
    SELECT w.week, s.t, p.t, 'both' FROM weeks w JOIN sender s ON s.week = w.week JOIN sender p ON p.acc = s.acc AND p.week = w.prev
    UNION ALL
    SELECT w.week, NULL, p.t, 'lost' FROM weeks w JOIN sender p ON p.week = w.prev
    WHERE NOT EXISTS (SELECT 1 FROM sender s WHERE s.acc = p.acc AND s.week = w.week)
)
SELECT week,
       CAST(round(coalesce(sum(t), 0), 2) AS DECIMAL(18, 2)) AS turnover,
       CAST(round(coalesce(sum(t0), 0), 2) AS DECIMAL(18, 2)) AS prev_turnover,
       CAST(round(coalesce(sum(t) FILTER (kind = 'new'), 0), 2) AS DECIMAL(18, 2)) AS from_new,
       CAST(round(coalesce(sum(t) FILTER (kind = 'returned'), 0), 2) AS DECIMAL(18, 2)) AS from_returned,
       CAST(round(coalesce(-sum(t0) FILTER (kind = 'lost'), 0), 2) AS DECIMAL(18, 2)) AS from_lost,
       CAST(round(coalesce(sum(t - t0) FILTER (kind = 'both' AND t > t0), 0), 2) AS DECIMAL(18, 2)) AS from_grown,
       CAST(round(coalesce(sum(t - t0) FILTER (kind = 'both' AND t < t0), 0), 2) AS DECIMAL(18, 2)) AS from_shrunk
FROM pairs GROUP BY week
