-- A new id is loaded by the first import that meets it, and skipped by the later ones.
WITH turns(payroll_type, turn) AS (VALUES (0, 1), (2, 2), (1, 3)),
judged AS (
    SELECT turn, amount,
           CASE WHEN earning_id IS NULL THEN 'rejected'
                WHEN earning_id IN (SELECT earning_id FROM earnings) THEN 'skipped'
                WHEN turn > min(turn) OVER (PARTITION BY earning_id) THEN 'skipped'
                ELSE 'loaded' END AS outcome
    FROM payroll_feed_acceptance JOIN turns USING (payroll_type)
)
SELECT payroll_type, count(outcome) AS extracted,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'loaded') AS loaded,
       coalesce(sum(amount) FILTER (outcome = 'loaded'), 0)::DECIMAL(28, 2) AS loaded_amount,
       ((SELECT count(*) FROM earnings) + sum(loaded) OVER (ORDER BY turn))::BIGINT AS rows_after
FROM turns LEFT JOIN judged USING (turn)
GROUP BY payroll_type, turn
