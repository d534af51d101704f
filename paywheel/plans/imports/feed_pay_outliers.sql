WITH due AS (SELECT max(period) AS p FROM payroll_feed),
delivered AS (
    SELECT registration, sum(amount)::DECIMAL(28, 2) AS feed_pay
    FROM payroll_feed WHERE payroll_type = 0 AND period = (FROM due) GROUP BY ALL
),
months AS (
    SELECT registration, period, sum(amount)::DECIMAL(28, 2) AS pay
    FROM earnings
    WHERE payroll_type = 0 AND amount IS NOT NULL AND date_diff('month', period, (FROM due)) BETWEEN 1 AND 12
    GROUP BY ALL
),
history AS (
    SELECT registration, pay AS usual_pay, (count(*) OVER (PARTITION BY registration))::INT AS history_months
    FROM months
    QUALIFY row_number() OVER (PARTITION BY registration ORDER BY pay) = (history_months + 1) // 2
)
SELECT *, CASE WHEN feed_pay > 3 * usual_pay THEN 'high' WHEN 3 * feed_pay < usual_pay THEN 'low' END AS direction
FROM delivered JOIN history USING (registration)
WHERE history_months >= 3 AND usual_pay > 0 AND direction IS NOT NULL
