SELECT * FROM earnings
