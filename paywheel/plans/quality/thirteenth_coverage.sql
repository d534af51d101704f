WITH years AS (
    SELECT registration, year(period)::INT AS pay_year,
           bool_or(payroll_type = 0 AND month(period) = 12) AS paid_in_december,
           (count(DISTINCT period) FILTER (payroll_type = 0))::INT AS months_paid,
           count(*) FILTER (payroll_type = 1) AS thirteenth_rows,
           coalesce(sum(amount) FILTER (payroll_type = 1), 0)::DECIMAL(28, 2) AS thirteenth_amount
    FROM earnings WHERE registration IS NOT NULL GROUP BY ALL
)
SELECT registration, pay_year,
       CASE WHEN paid_in_december AND thirteenth_rows = 0 THEN 'missing'
            WHEN thirteenth_rows > 0 AND months_paid = 0 THEN 'without_monthly'
            WHEN thirteenth_rows > 1 THEN 'repeated' END AS finding,
       months_paid, thirteenth_rows, thirteenth_amount
FROM years
WHERE finding IS NOT NULL
