WITH months AS (
    SELECT entity_code, period, registration,
           coalesce(sum(amount) FILTER (payroll_type = 0), 0)::DECIMAL(28, 2) AS monthly_amount,
           coalesce(sum(amount) FILTER (payroll_type = 1), 0)::DECIMAL(28, 2) AS thirteenth_amount,
           coalesce(sum(amount) FILTER (payroll_type = 2), 0)::DECIMAL(28, 2) AS supplementary_amount,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
    FROM earnings WHERE registration IS NOT NULL AND payroll_type IN (0, 1, 2) GROUP BY ALL
),
names AS (
    SELECT registration, name, job_title FROM employees
    QUALIFY row_number() OVER (PARTITION BY registration ORDER BY if(active = 1, 0, 1), employee_id DESC) = 1
)
SELECT entity_code, period, registration, name, job_title,
       monthly_amount, thirteenth_amount, supplementary_amount, total_amount,
       (sum(total_amount) OVER (PARTITION BY entity_code, registration, year(period) ORDER BY period))::DECIMAL(28, 2)
           AS year_to_date
FROM months LEFT JOIN names USING (registration)
