SELECT * FROM employees WHERE active = 1
