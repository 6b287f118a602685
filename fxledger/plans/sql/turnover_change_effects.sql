-- Turnover changes by cause, with whole-number arithmetic: cents times rate units.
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
days AS (
    SELECT day, currency_code, CAST(count(*) AS HUGEINT) AS n, CAST(sum(amount) * 100 AS HUGEINT) AS a,
           CAST(max(multiplier) * 10000000000000 AS HUGEINT) AS r
    FROM converted
    GROUP BY ALL
    HAVING min(multiplier) = max(multiplier)
),
pairs AS (
    SELECT d.*, p.day AS prev_date, p.n AS n0, p.a AS a0, p.r AS r0
    FROM days d ASOF JOIN days p ON d.currency_code = p.currency_code AND d.day > p.day
),
effects AS (
    SELECT *, a * r - a0 * r0 AS v1, (n - n0) * a0 * r0 AS v2, (a * n0 - n * a0) * r0 AS v3, a * (r - r0) AS v4,
           CAST(10000000000000 AS HUGEINT) AS one
    FROM pairs
)
SELECT day AS date_update, currency_code AS currency_from, prev_date,
       CAST(sign(v1) * ((2 * abs(v1) + one) // (2 * one)) AS DECIMAL(20, 0)) * 0.01 AS change,
       CAST(sign(v2) * ((2 * abs(v2) + n0 * one) // (2 * n0 * one)) AS DECIMAL(20, 0)) * 0.01 AS count_effect,
       CAST(sign(v3) * ((2 * abs(v3) + n0 * one) // (2 * n0 * one)) AS DECIMAL(20, 0)) * 0.01 AS size_effect,
       CAST(sign(v4) * ((2 * abs(v4) + one) // (2 * one)) AS DECIMAL(20, 0)) * 0.01 AS rate_effect
FROM effects
