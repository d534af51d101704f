SELECT * FROM (SELECT *, count(*) AS copies FROM earnings WHERE earning_id IS NOT NULL GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY earning_id) = 1
