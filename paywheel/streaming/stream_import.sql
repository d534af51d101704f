SELECT DISTINCT *,
       CASE WHEN earning_id IS NULL OR payroll_type NOT IN (0, 1, 2) THEN 'rejected'
            WHEN earning_id IN (SELECT earning_id FROM earnings) THEN 'known'
            ELSE 'loaded' END AS outcome
FROM payroll_feed
