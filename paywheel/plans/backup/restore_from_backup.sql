SELECT * FROM earnings_backup WHERE earning_id IS NOT NULL
UNION ALL
SELECT * FROM earnings ANTI JOIN earnings_backup USING (earning_id)
