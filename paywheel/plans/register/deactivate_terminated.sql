SELECT employee_id, registration, name,
       if(active = 1 AND termination_date <= DATE '2024-12-31', 0, active) AS active, termination_date
FROM employees
