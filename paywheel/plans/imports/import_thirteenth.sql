SELECT * FROM earnings WHERE payroll_type = 1
UNION ALL
SELECT * FROM payroll_feed ANTI JOIN earnings USING (earning_id) WHERE payroll_type = 1 AND earning_id IS NOT NULL
