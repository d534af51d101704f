SELECT max(earning_id) AS max_key FROM earnings
