SELECT earning_id FROM earnings_backup
