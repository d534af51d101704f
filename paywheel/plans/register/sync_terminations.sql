SELECT employee_id, e.registration, name, active,
       if(active = 1 AND s.registration IS NOT NULL, s.latest, termination_date) AS termination_date
FROM employees e
LEFT JOIN (SELECT registration, max(separation_date) AS latest FROM employment_status GROUP BY ALL) s
    ON s.registration = e.registration
