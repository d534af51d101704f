WITH done AS (SELECT run_id, step, min(logged_at) AS done_at FROM run_log WHERE outcome = 'ok' GROUP BY ALL),
prerequisites(step, needs, finding) AS (
    VALUES ('import_monthly', 'backup', 'no_backup_first'),
           ('import_supplementary', 'backup', 'no_backup_first'),
           ('import_thirteenth', 'backup', 'no_backup_first'),
           ('import_monthly', 'check_monthly', 'unchecked_import'),
           ('import_monthly', 'check_supplementary', 'unchecked_import'),
           ('import_supplementary', 'check_monthly', 'unchecked_import'),
           ('import_supplementary', 'check_supplementary', 'unchecked_import'),
           ('import_thirteenth', 'check_thirteenth', 'unchecked_import')
),
runs AS (SELECT run_id, min(logged_at) AS started_at FROM run_log GROUP BY ALL),
findings AS (
    SELECT d.run_id, finding
    FROM done d JOIN prerequisites USING (step)
    WHERE NOT EXISTS (FROM done p WHERE p.run_id = d.run_id AND p.step = needs AND p.done_at <= d.done_at)
    UNION
    SELECT run_id, 'early_sync'
    FROM done s JOIN done i USING (run_id)
    WHERE s.step = 'sync_terminations' AND i.step IN (SELECT step FROM prerequisites) AND s.done_at < i.done_at
    UNION
    SELECT run_id, 'unfinished'
    FROM runs LEFT JOIN done USING (run_id)
    GROUP BY run_id
    HAVING count(*) FILTER (step IN ('import_monthly', 'import_supplementary', 'sync_terminations')) < 3
)
SELECT run_id, finding, started_at FROM findings JOIN runs USING (run_id)
