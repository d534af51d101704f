WITH fresh AS (FROM payroll_feed ANTI JOIN earnings USING (earning_id) WHERE earning_id IS NOT NULL)
SELECT 'backup' AS step, count(*) AS rows_affected
FROM earnings WHERE earning_id NOT IN (SELECT earning_id FROM earnings_backup)
UNION ALL
SELECT 'import_monthly', count(*) FROM fresh WHERE payroll_type = 0
UNION ALL
SELECT 'import_supplementary', count(*)
FROM fresh WHERE payroll_type = 2 AND earning_id NOT IN (SELECT earning_id FROM fresh WHERE payroll_type = 0)
UNION ALL
SELECT 'import_thirteenth', count(*)
FROM fresh WHERE payroll_type = 1 AND earning_id NOT IN (SELECT earning_id FROM fresh WHERE payroll_type IN (0, 2))
UNION ALL
SELECT 'sync_terminations', count(*) FROM employees SEMI JOIN employment_status USING (registration) WHERE active = 1
