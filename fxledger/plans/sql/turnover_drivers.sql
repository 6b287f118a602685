-- Each currency's share of a published day and its part in the change.
WITH days AS (SELECT DISTINCT date_update FROM mart_published),
codes AS (SELECT DISTINCT currency_from FROM mart_published),
grid AS (
    SELECT d.date_update, c.currency_from, coalesce(m.amount_total, CAST(0 AS DECIMAL(14, 2))) AS amount_total
    FROM days d CROSS JOIN codes c
    LEFT JOIN mart_published m ON m.date_update = d.date_update AND m.currency_from = c.currency_from
)
SELECT date_update, currency_from, amount_total,
       CASE WHEN sum(amount_total) OVER (PARTITION BY date_update) <> 0
            THEN CAST(amount_total AS DOUBLE) / CAST(sum(amount_total) OVER (PARTITION BY date_update) AS DOUBLE) END AS share,
       CAST(amount_total - lag(amount_total) OVER (PARTITION BY currency_from ORDER BY date_update) AS DECIMAL(15, 2)) AS change
FROM grid
