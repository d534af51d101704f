SELECT 'production' AS environment, * FROM payroll_feed WHERE payroll_type IN (0, 1, 2)
UNION ALL
SELECT 'acceptance', * FROM payroll_feed_acceptance WHERE payroll_type IN (0, 1, 2)
