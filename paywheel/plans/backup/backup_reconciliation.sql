WITH source AS (SELECT earning_id, count(*) AS n, sum(amount) AS total FROM earnings GROUP BY ALL),
saved AS (SELECT earning_id, count(*) AS n, sum(amount) AS total FROM earnings_backup GROUP BY ALL),
unequal_copies AS (
    (FROM earnings EXCEPT ALL FROM earnings_backup) UNION ALL (FROM earnings_backup EXCEPT ALL FROM earnings)
),
unequal_values AS ((FROM earnings EXCEPT FROM earnings_backup) UNION ALL (FROM earnings_backup EXCEPT FROM earnings))
SELECT earning_id,
       CASE WHEN saved.n IS NULL THEN 'not_backed_up'
            WHEN source.n IS NULL THEN 'only_in_backup'
            WHEN earning_id IN (SELECT earning_id FROM unequal_values) THEN 'values_differ'
            ELSE 'copies_differ' END AS status,
       coalesce(source.n, 0) AS source_rows,
       coalesce(saved.n, 0) AS backup_rows,
       (coalesce(source.total, 0) - coalesce(saved.total, 0))::DECIMAL(28, 2) AS amount_gap
FROM source FULL JOIN saved USING (earning_id)
WHERE earning_id IN (SELECT earning_id FROM unequal_copies)
