WITH RECURSIVE tokens AS (
    SELECT employee_id, 'r' || registration AS token FROM employees
    UNION SELECT employee_id, 'p' || person_code FROM employees
    UNION SELECT employee_id, 'r' || previous_registration FROM employees
          WHERE previous_registration IN (SELECT registration FROM employees)
),
stars AS (SELECT employee_id AS a, min(employee_id) OVER (PARTITION BY token) AS b FROM tokens WHERE token IS NOT NULL),
links AS (SELECT a, b FROM stars UNION SELECT b, a FROM stars),
reached(employee_id, origin) AS (
    SELECT employee_id, employee_id FROM employees WHERE employee_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = employee_id WHERE b > origin
),
members AS (
    SELECT employee_id, entity_code, min(origin) AS person_id
    FROM reached JOIN employees USING (employee_id) GROUP BY ALL
)
SELECT employee_id, person_id, n_records, n_bodies
FROM members
JOIN (SELECT person_id, count(*) AS n_records, count(DISTINCT entity_code) AS n_bodies FROM members GROUP BY ALL)
    USING (person_id)
