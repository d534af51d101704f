WITH pay AS (
    SELECT entity_code, registration, period, sum(amount) AS paid
    FROM earnings WHERE payroll_type = 0 AND registration IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
),
shifted AS (SELECT entity_code, registration, (period + INTERVAL 1 MONTH)::DATE AS period, paid AS paid_before FROM pay)
SELECT entity_code, period,
       coalesce(sum(paid_before), 0)::DECIMAL(28, 2) AS previous_total,
       coalesce(sum(paid) FILTER (paid_before IS NULL), 0)::DECIMAL(28, 2) AS joiners,
       coalesce(sum(paid_before) FILTER (paid IS NULL), 0)::DECIMAL(28, 2) AS leavers,
       coalesce(sum(paid - paid_before), 0)::DECIMAL(28, 2) AS pay_change,
       coalesce(sum(paid), 0)::DECIMAL(28, 2) AS total
FROM pay FULL JOIN shifted USING (entity_code, registration, period)
WHERE period <= (SELECT max(period) FROM earnings)
GROUP BY ALL
