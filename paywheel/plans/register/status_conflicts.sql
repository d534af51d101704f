SELECT registration, count(*) AS n_rows, count(DISTINCT separation_date) AS n_dates,
       min(separation_date) AS earliest_date, max(separation_date) AS latest_date,
       count(*) > count(separation_date) AS has_undated,
       (SELECT count(*) FROM employees e WHERE e.registration = s.registration AND active = 1) AS active_employees
FROM employment_status s
WHERE registration IS NOT NULL
GROUP BY registration
HAVING n_dates > 1 OR (n_dates = 1 AND has_undated)
