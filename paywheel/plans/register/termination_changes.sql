WITH dates AS (
    SELECT employee_id, termination_date AS old_date,
           if(count(s.registration) = 0, termination_date, max(separation_date)) AS new_date,
           count(s.registration) AS status_rows
    FROM employees e LEFT JOIN employment_status s ON s.registration = e.registration
    WHERE active = 1
    GROUP BY employee_id, termination_date
)
SELECT *, CASE WHEN status_rows = 0 THEN 'unmatched'
               WHEN old_date IS NOT DISTINCT FROM new_date THEN 'unchanged'
               WHEN old_date IS NULL THEN 'set'
               WHEN new_date IS NULL THEN 'cleared'
               ELSE 'moved' END AS change
FROM dates
