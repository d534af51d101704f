WITH ids AS (
    SELECT earning_id, count(*) AS n,
           EXISTS (SELECT 1 FROM earnings_backup b WHERE b.earning_id = e.earning_id) AS saved
    FROM earnings e WHERE earning_id IS NOT NULL GROUP BY earning_id
),
runs AS (SELECT *, sum(saved::INT) OVER (ORDER BY earning_id) AS run FROM ids)
SELECT min(earning_id) AS first_id, max(earning_id) AS last_id, count(*) AS n_ids, sum(n)::BIGINT AS n_rows
FROM runs WHERE NOT saved
GROUP BY run
