SELECT (SELECT max(earning_id) FROM earnings) AS source_max,
       (SELECT max(earning_id) FROM earnings_backup) AS backup_max,
       (SELECT max(earning_id) FROM earnings) - (SELECT max(earning_id) FROM earnings_backup) AS key_gap
