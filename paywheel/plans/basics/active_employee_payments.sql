SELECT *
FROM payroll_feed
JOIN (SELECT registration, max(employee_id) AS employee_id FROM employees WHERE active = 1 GROUP BY ALL)
    USING (registration)
