WITH due AS (SELECT max(period) AS p FROM payroll_feed),
delivered AS (FROM payroll_feed WHERE payroll_type = 0 AND period = (FROM due))
SELECT employee_id, entity_code, registration,
       (SELECT max(period) FROM earnings x WHERE x.registration = e.registration AND payroll_type = 0)
           AS last_paid_period,
       entity_code IN (SELECT entity_code FROM delivered) AS body_delivered
FROM employees e ANTI JOIN delivered USING (registration)
WHERE active = 1 AND (FROM due) IS NOT NULL
  AND (hire_date IS NULL OR hire_date < (FROM due))
  AND (termination_date IS NULL OR termination_date >= (FROM due))
