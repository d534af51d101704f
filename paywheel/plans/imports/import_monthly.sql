SELECT * FROM earnings
UNION ALL
SELECT * FROM payroll_feed ANTI JOIN earnings USING (earning_id) WHERE payroll_type = 0 AND earning_id IS NOT NULL
