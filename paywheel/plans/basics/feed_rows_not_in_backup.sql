SELECT * FROM payroll_feed WHERE earning_id NOT IN (SELECT earning_id FROM earnings_backup)
