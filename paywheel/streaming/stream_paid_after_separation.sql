SELECT DISTINCT earning_id, registration, period, amount, separation_date
FROM payroll_feed JOIN (SELECT DISTINCT registration, separation_date FROM employment_status) USING (registration)
WHERE payroll_type = 0 AND earning_id IS NOT NULL AND amount > 0 AND separation_date < period
