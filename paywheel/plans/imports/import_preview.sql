WITH judged AS (
    SELECT *,
           CASE WHEN earning_id IS NULL THEN 'null_id'
                WHEN NOT EXISTS (FROM earnings e WHERE e.earning_id = f.earning_id) THEN 'new'
                WHEN EXISTS (
                    FROM earnings e
                    WHERE e.earning_id = f.earning_id AND e.period = f.period AND e.payroll_type = f.payroll_type
                      AND e.entity_code = f.entity_code AND e.registration IS NOT DISTINCT FROM f.registration
                      AND e.amount IS NOT DISTINCT FROM f.amount
                ) THEN 'unchanged'
                ELSE 'changed' END AS state
    FROM payroll_feed f
)
SELECT entity_code, payroll_type,
       count(*) FILTER (state = 'null_id') AS null_ids,
       count(*) FILTER (state = 'new') AS new_rows,
       count(*) FILTER (state = 'unchanged') AS unchanged_rows,
       count(*) FILTER (state = 'changed') AS changed_rows,
       coalesce(sum(amount) FILTER (state = 'new'), 0)::DECIMAL(28, 2) AS new_amount
FROM judged
GROUP BY ALL
