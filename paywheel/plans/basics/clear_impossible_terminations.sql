SELECT * REPLACE (CASE WHEN termination_date < hire_date THEN NULL ELSE termination_date END AS termination_date)
FROM employees
