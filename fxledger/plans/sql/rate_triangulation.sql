-- Direct rate to 420 against the rate through 430 on the same day.
WITH single AS (
    SELECT currency_code, currency_code_with, CAST(date_update AS DATE) AS rate_date, max(currency_with_div) AS rate
    FROM pay_rate GROUP BY ALL HAVING count(DISTINCT currency_with_div) = 1
)
SELECT d.rate_date, d.currency_code, d.rate AS direct,
       CAST(v.rate AS DOUBLE) * CAST(c.rate AS DOUBLE) AS implied,
       CAST(v.rate AS DOUBLE) * CAST(c.rate AS DOUBLE) / CAST(d.rate AS DOUBLE) - 1.0 AS deviation
FROM single d
JOIN single v ON v.currency_code = d.currency_code AND v.rate_date = d.rate_date AND v.currency_code_with = 430
JOIN single c ON c.currency_code = 430 AND c.currency_code_with = 420 AND c.rate_date = d.rate_date
WHERE d.currency_code_with = 420 AND d.currency_code NOT IN (420, 430)
