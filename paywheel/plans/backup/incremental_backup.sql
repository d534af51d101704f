SELECT * FROM earnings_backup
UNION ALL
SELECT * FROM earnings WHERE earning_id NOT IN (SELECT earning_id FROM earnings_backup)
