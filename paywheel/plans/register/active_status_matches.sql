SELECT employee_id, registration, termination_date, separation_date
FROM employees JOIN employment_status USING (registration)
WHERE active = 1
