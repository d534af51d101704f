SELECT entity_code, registration, period, payroll_type, amount,
       count(*) AS n_ids, min(earning_id) AS first_id, max(earning_id) AS last_id,
       (sum(amount) - amount)::DECIMAL(28, 2) AS excess_amount
FROM (SELECT DISTINCT * FROM earnings WHERE earning_id IS NOT NULL AND registration IS NOT NULL AND amount > 0)
GROUP BY entity_code, registration, period, payroll_type, amount
HAVING n_ids > 1
