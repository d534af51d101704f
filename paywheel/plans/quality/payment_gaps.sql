WITH neighbours AS (
    SELECT registration, period AS paid, lead(period) OVER (PARTITION BY registration ORDER BY period) AS paid_again
    FROM (SELECT DISTINCT registration, period FROM earnings WHERE payroll_type = 0 AND registration IS NOT NULL)
)
SELECT registration,
       (paid + INTERVAL 1 MONTH)::DATE AS first_unpaid,
       (paid_again - INTERVAL 1 MONTH)::DATE AS last_unpaid,
       (date_diff('month', paid, paid_again) - 1)::INT AS n_months,
       (SELECT count(DISTINCT period) FROM earnings_backup b
        WHERE b.registration = n.registration AND payroll_type = 0 AND period > paid AND period < paid_again
       )::INT AS months_in_backup
FROM neighbours n
WHERE date_diff('month', paid, paid_again) > 1
