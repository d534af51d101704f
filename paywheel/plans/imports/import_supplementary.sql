SELECT * FROM earnings WHERE payroll_type = 2
UNION ALL
SELECT * FROM payroll_feed ANTI JOIN earnings USING (earning_id) WHERE payroll_type = 2 AND earning_id IS NOT NULL
