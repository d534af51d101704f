SELECT person_code, period, count(DISTINCT entity_code) AS n_bodies, count(DISTINCT registration) AS n_registrations,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM earnings
JOIN (SELECT registration, min(person_code) AS person_code FROM employees GROUP BY registration) USING (registration)
WHERE payroll_type = 0 AND person_code IS NOT NULL
GROUP BY ALL
HAVING n_bodies > 1
