-- A new id is loaded by the first import that meets it.
WITH turns(payroll_type, turn, step) AS (
    VALUES (0, 1, 'import_monthly'), (2, 2, 'import_supplementary'), (1, 3, 'import_thirteenth')
),
affected AS (
    SELECT 'backup' AS step, entity_code, amount
    FROM earnings WHERE earning_id NOT IN (SELECT earning_id FROM earnings_backup)
    UNION ALL
    SELECT step, entity_code, amount
    FROM payroll_feed ANTI JOIN earnings USING (earning_id) JOIN turns USING (payroll_type)
    WHERE earning_id IS NOT NULL
    QUALIFY turn = min(turn) OVER (PARTITION BY earning_id)
    UNION ALL
    SELECT 'sync_terminations', entity_code, NULL
    FROM employees SEMI JOIN employment_status USING (registration) WHERE active = 1
)
SELECT step, entity_code, count(*) AS rows_affected, sum(amount)::DECIMAL(28, 2) AS amount
FROM affected
GROUP BY step, entity_code
