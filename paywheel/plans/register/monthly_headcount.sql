WITH calendar AS (
    SELECT entity_code,
           unnest((SELECT generate_series(min(period), max(period), INTERVAL 1 MONTH) FROM earnings))::DATE AS period
    FROM (SELECT DISTINCT entity_code FROM employees)
),
dated AS (FROM employees WHERE hire_date <= coalesce(termination_date, hire_date))
SELECT entity_code, period,
       count(*) FILTER (hire_date BETWEEN period AND last_day(period)) AS hires,
       count(*) FILTER (termination_date BETWEEN period AND last_day(period)) AS exits,
       count(*) FILTER (hire_date <= last_day(period) AND coalesce(termination_date > last_day(period), true))
           AS headcount
FROM calendar LEFT JOIN dated USING (entity_code)
GROUP BY ALL
