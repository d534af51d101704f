WITH judged AS (
    SELECT *,
           CASE WHEN earning_id IS NULL THEN 'null_id'
                WHEN earning_id IN (SELECT earning_id FROM earnings_backup) THEN 'backed_up'
                WHEN earning_id < (SELECT max(earning_id) FROM earnings_backup) THEN 'hole'
                ELSE 'beyond' END AS state
    FROM earnings
)
SELECT entity_code, period, count(*) AS n_rows,
       count(*) FILTER (state = 'null_id') AS null_ids,
       count(*) FILTER (state = 'backed_up') AS backed_up,
       count(*) FILTER (state = 'hole') AS holes,
       count(*) FILTER (state = 'beyond') AS beyond,
       coalesce(sum(amount) FILTER (state <> 'backed_up'), 0)::DECIMAL(28, 2) AS amount_at_risk
FROM judged
GROUP BY ALL
