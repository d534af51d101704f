SELECT CASE grouping(entity_code, period, payroll_type)
           WHEN 0 THEN 'type' WHEN 1 THEN 'period' WHEN 3 THEN 'entity' ELSE 'all' END AS level,
       entity_code, period, payroll_type, count(*) AS n_rows, count(DISTINCT registration) AS payees,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM earnings
GROUP BY ROLLUP (entity_code, period, payroll_type)
