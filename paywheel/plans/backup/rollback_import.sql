WITH judged AS (
    SELECT *, coalesce(earning_id > (SELECT max(earning_id) FROM earnings_backup), false) AS removed FROM earnings
)
SELECT entity_code, period, payroll_type,
       count(*) FILTER (removed) AS rows_removed,
       coalesce(sum(amount) FILTER (removed), 0)::DECIMAL(28, 2) AS amount_removed,
       count(*) FILTER (NOT removed) AS rows_left
FROM judged
GROUP BY ALL
HAVING rows_removed > 0
