WITH entries AS (
    SELECT DISTINCT entry_id, entity_code, period, step, logged_at,
           try_cast(
               regexp_extract(message, '\((\d{1,18}) (rows? affected|linha afetada|linhas afetadas)\)', 1) AS BIGINT
           ) AS rows_affected
    FROM run_log
    WHERE outcome = 'ok'
      AND step IN ('backup', 'import_monthly', 'import_supplementary', 'import_thirteenth', 'sync_terminations')
)
SELECT * EXCLUDE (logged_at),
       lag(rows_affected IGNORE NULLS) OVER (PARTITION BY entity_code, step ORDER BY logged_at, entry_id)
           AS previous_rows
FROM entries
