WITH imports(step, payroll_type) AS (
    VALUES ('import_monthly', 0), ('import_thirteenth', 1), ('import_supplementary', 2)
),
entries AS (
    SELECT DISTINCT entry_id, entity_code, period, payroll_type,
           try_cast(
               regexp_extract(message, '\((\d{1,18}) (rows? affected|linha afetada|linhas afetadas)\)', 1) AS BIGINT
           ) AS n
    FROM run_log JOIN imports USING (step) WHERE outcome = 'ok'
),
noted AS (
    SELECT entity_code, period, payroll_type, sum(n)::BIGINT AS logged_rows, count(*) - count(n) AS unreadable
    FROM entries GROUP BY ALL
),
held AS (SELECT entity_code, period, payroll_type, count(*) AS n FROM earnings GROUP BY ALL)
SELECT entity_code, period, payroll_type, logged_rows, coalesce(n, 0) AS stored_rows,
       CASE WHEN unreadable IS NULL THEN 'unlogged'
            WHEN unreadable > 0 THEN 'unreadable'
            WHEN logged_rows = stored_rows THEN 'equal'
            ELSE 'different' END AS status
FROM noted FULL JOIN held USING (entity_code, period, payroll_type)
