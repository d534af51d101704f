WITH pending AS (FROM earnings WHERE earning_id NOT IN (SELECT earning_id FROM earnings_backup)),
after_backup AS (FROM earnings_backup UNION ALL FROM pending),
monthly AS (FROM payroll_feed ANTI JOIN earnings USING (earning_id) WHERE payroll_type = 0 AND earning_id IS NOT NULL),
after_monthly AS (FROM earnings UNION ALL FROM monthly),
extra AS (
    FROM payroll_feed ANTI JOIN after_monthly USING (earning_id) WHERE payroll_type = 2 AND earning_id IS NOT NULL
),
after_extra AS (FROM after_monthly UNION ALL FROM extra),
synced AS (
    SELECT e.active = 1 AND s.registration IS NOT NULL AS matched, if(matched, s.latest, e.termination_date) AS ended
    FROM employees e
    LEFT JOIN (SELECT registration, max(separation_date) AS latest FROM employment_status GROUP BY ALL) s
        ON s.registration = e.registration
)
SELECT 1 AS step_no, 'backup' AS step, (SELECT count(*) FROM pending) AS rows_affected, count(*) AS rows_after,
       sum(amount)::DECIMAL(28, 2) AS amount_after, NULL::BIGINT AS dated_after
FROM after_backup
UNION ALL
SELECT 2, 'import_monthly', (SELECT count(*) FROM monthly), count(*), sum(amount)::DECIMAL(28, 2), NULL
FROM after_monthly
UNION ALL
SELECT 3, 'import_supplementary', (SELECT count(*) FROM extra), count(*), sum(amount)::DECIMAL(28, 2), NULL
FROM after_extra
UNION ALL
SELECT 4, 'sync_terminations', count(*) FILTER (matched), count(*), NULL, count(ended) FROM synced
