-- Runs of calendar days without a base-currency rate, per currency.
WITH d AS (
    SELECT DISTINCT currency_code, CAST(date_update AS DATE) AS rate_date FROM pay_rate WHERE currency_code_with = 420
), n AS (
    SELECT *, lead(rate_date) OVER (PARTITION BY currency_code ORDER BY rate_date) AS nxt FROM d
)
SELECT currency_code, rate_date + 1 AS gap_start, nxt - 1 AS gap_end, CAST(nxt - rate_date - 1 AS BIGINT) AS days
FROM n WHERE nxt - rate_date > 1
