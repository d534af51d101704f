SELECT * FROM earnings_backup
UNION ALL
SELECT * FROM earnings WHERE period = (SELECT max(period) FROM earnings)
