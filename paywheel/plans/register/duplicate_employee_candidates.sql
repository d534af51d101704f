WITH named AS (
    SELECT *, trim(regexp_replace(lower(strip_accents(name)), ' +', ' ', 'g'), ' ') AS plain FROM employees
)
SELECT l.employee_id AS left_id, r.employee_id AS right_id, l.entity_code, (l.plain <> r.plain)::INT AS distance
FROM named l JOIN named r ON l.entity_code = r.entity_code AND l.employee_id < r.employee_id
WHERE l.plain <> '' AND r.plain <> ''
  AND NOT coalesce(l.registration = r.registration, false) AND NOT coalesce(l.person_code = r.person_code, false)
  AND CASE WHEN abs(length(l.plain) - length(r.plain)) <= 1 THEN levenshtein(l.plain, r.plain) <= 1 END
