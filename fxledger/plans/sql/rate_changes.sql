-- Daily rate per currency and its change since the last single-rate day.
WITH rates AS (
    SELECT DISTINCT currency_code, currency_with_div, CAST(date_update AS DATE) AS rate_date
    FROM pay_rate
    WHERE currency_code_with = 420
),
d AS (
    SELECT currency_code, rate_date, count(*) AS n_rates,
           CASE WHEN count(*) = 1 THEN max(currency_with_div) END AS rate
    FROM rates GROUP BY ALL
),
p AS (
    SELECT *,
           last_value(CASE WHEN n_rates = 1 THEN rate_date END IGNORE NULLS) OVER w AS prev_date,
           last_value(CASE WHEN n_rates = 1 THEN rate END IGNORE NULLS) OVER w AS prev_rate
    FROM d
    WINDOW w AS (PARTITION BY currency_code ORDER BY rate_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT currency_code, rate_date, CAST(n_rates AS BIGINT) AS n_rates, rate, prev_date,
       CASE WHEN rate IS NOT NULL AND prev_date IS NOT NULL
            THEN 100.0 * (CAST(rate AS DOUBLE) / CAST(prev_rate AS DOUBLE) - 1.0) END AS pct_change
FROM p
