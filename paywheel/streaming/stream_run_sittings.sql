WITH pauses AS (
    SELECT *, logged_at - lag(logged_at) OVER (PARTITION BY run_id ORDER BY logged_at) AS pause
    FROM (SELECT DISTINCT entry_id, run_id, logged_at, outcome FROM run_log)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY run_id ORDER BY logged_at) AS sitting
    FROM pauses
)
SELECT run_id, min(logged_at) AS started_at, max(logged_at) AS ended_at,
       count(*) AS n_entries, count(*) FILTER (outcome = 'failed') AS n_failed
FROM numbered
GROUP BY run_id, sitting
