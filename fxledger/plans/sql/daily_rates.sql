-- Distinct daily rates against the base currency.
WITH rates AS (
    SELECT DISTINCT currency_code, currency_with_div, CAST(date_update AS DATE) AS rate_date
    FROM pay_rate
    WHERE currency_code_with = 420
)
SELECT * FROM rates
