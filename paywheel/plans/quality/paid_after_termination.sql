SELECT entity_code, registration, separation_date, min(period) AS first_period, max(period) AS last_period,
       count(*) AS n_rows, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM earnings
JOIN (SELECT registration, max(separation_date) AS separation_date FROM employment_status GROUP BY registration)
    USING (registration)
WHERE payroll_type = 0 AND amount > 0 AND period > separation_date
GROUP BY ALL
