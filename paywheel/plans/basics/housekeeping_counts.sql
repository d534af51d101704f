WITH synced AS (
    SELECT s.registration IS NOT NULL AS matched, if(matched, s.latest, e.termination_date) AS termination_date
    FROM employees e
    LEFT JOIN (SELECT registration, max(separation_date) AS latest FROM employment_status GROUP BY ALL) s
        ON s.registration = e.registration
    WHERE e.active = 1
)
SELECT 'backup' AS step, count(*) AS rows_affected
FROM earnings WHERE earning_id NOT IN (SELECT earning_id FROM earnings_backup)
UNION ALL
SELECT 'sync_terminations', count(*) FROM synced WHERE matched
UNION ALL
SELECT 'deactivate_terminated', count(*) FROM synced WHERE termination_date <= DATE '2024-12-31'
