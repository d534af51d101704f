WITH variants AS (
    SELECT 'earnings' AS table_name, earning_id::VARCHAR AS k, n
    FROM (SELECT *, count(*) AS n FROM earnings GROUP BY ALL)
    UNION ALL
    SELECT 'earnings_backup', earning_id::VARCHAR, n FROM (SELECT *, count(*) AS n FROM earnings_backup GROUP BY ALL)
    UNION ALL
    SELECT 'payroll_feed', earning_id::VARCHAR, n FROM (SELECT *, count(*) AS n FROM payroll_feed GROUP BY ALL)
    UNION ALL
    SELECT 'employees', registration, n FROM (SELECT *, count(*) AS n FROM employees GROUP BY ALL)
    UNION ALL
    SELECT 'employment_status', registration, n FROM (SELECT *, count(*) AS n FROM employment_status GROUP BY ALL)
),
per_key AS (SELECT table_name, k, sum(n) AS n, count(*) AS n_variants FROM variants GROUP BY table_name, k),
profiled(table_name, key_column) AS (
    VALUES ('earnings', 'earning_id'), ('earnings_backup', 'earning_id'), ('payroll_feed', 'earning_id'),
           ('employees', 'registration'), ('employment_status', 'registration')
)
SELECT table_name, key_column,
       coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (k IS NULL), 0)::BIGINT AS null_keys,
       count(k) AS distinct_keys,
       count(k) FILTER (n > 1) AS repeated_keys,
       count(k) FILTER (n_variants > 1) AS disputed_keys,
       coalesce(max(n) FILTER (k IS NOT NULL), 0)::BIGINT AS max_rows_per_key
FROM profiled LEFT JOIN per_key USING (table_name)
GROUP BY ALL
