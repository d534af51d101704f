SELECT * FROM earnings_backup
UNION ALL
SELECT * FROM earnings ANTI JOIN earnings_backup USING (earning_id) WHERE earning_id IS NOT NULL
